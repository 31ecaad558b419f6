"""Token bucket, sliding and fixed windows against sequential models (made-up request logs)."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from eventide.functions import sequence
from eventide.operators import ratelimit
from tests.helpers import frame, ts


def lines(seed, n=500):
    rnd = random.Random(seed)
    rows, t = [], 1_772_400_000_000_000
    for seq in range(n):
        t += rnd.choice([0, 50, 900, 20_000, 400_000, 3_000_000])
        ip = "10.40.3.17" if rnd.random() < 0.35 else rnd.choice(["10.0.0.1", None, "::1", "10.0.0.2 "])
        rows.append({"seq": seq, "ts": ts(t), "client_ip": ip, "status": 200, "entry_point": "web", "method": "GET",
                     "path": "/", "bytes_in": 1, "bytes_out": 1, "_t": t})
    rows += [dict(rows[i]) for i in range(0, n, 37)]  # lines shipped twice
    return rows


def bucket_model(rows, rate, burst):
    state, out = {}, {}
    for r in sorted({r["seq"]: r for r in rows}.values(), key=lambda r: (r["_t"], r["seq"])):
        level, last = state.get(r["client_ip"], (Fraction(burst), None))
        if last is not None:
            level = min(Fraction(burst), level + Fraction(rate) * Fraction(r["_t"] - last, 1_000_000))
        ok = level >= 1
        state[r["client_ip"]] = (level - 1 if ok else level, r["_t"])
        out[r["seq"]] = ok
    return out


def test_token_bucket_matches_the_model(spark):
    rows = lines(5)
    df = frame(spark, "access_log", rows)
    for rate, burst in [(2, 3), (1, 1), (2_500, 5_000)]:
        got = {r.seq: r.allowed for r in ratelimit.throttle(df, rate, burst).collect()}
        assert got == bucket_model(rows, rate, burst)


def test_a_client_that_is_never_idle_is_cut_and_matches_the_model(spark):
    rnd = random.Random(9)
    rows, t = [], 1_772_400_000_000_000
    for seq in range(3_000):
        t += rnd.choice([100, 300, 500]) if seq % 1_000 < 300 else rnd.choice([400, 600, 900])  # bursts above the rate
        rows.append({"seq": seq, "ts": ts(t), "client_ip": "a", "_t": t})
    df = frame(spark, "access_log", rows)
    got = {r.seq: r.allowed for r in ratelimit.throttle(df, 2_500, 40).collect()}
    assert got == bucket_model(rows, 2_500, 40)
    assert 0 < sum(not ok for ok in got.values()) < 1_000
    timed = df.select("seq", "client_ip", F.unix_micros("ts").alias("t"))
    cut = sequence.full_bucket_segments(timed, ["client_ip"], "t", "seq", Fraction(2_500), 1_000_000)
    assert cut.select("segment").distinct().count() > 100


def test_sliding_window_matches_the_model(spark):
    rows = lines(6)
    df = frame(spark, "access_log", rows)
    uniq = sorted({r["seq"]: r for r in rows}.values(), key=lambda r: r["seq"])
    w = 1_000_000
    want = {}
    for r in uniq:
        n = sum(1 for o in uniq if o["client_ip"] == r["client_ip"] and r["_t"] - w < o["_t"] <= r["_t"]
                and (o["_t"] < r["_t"] or o["seq"] <= r["seq"]))
        want[r["seq"]] = (n, n <= 3)
    got = {r.seq: (r.n, r.allowed) for r in ratelimit.sliding_rate_limit(df, 3, w).collect()}
    assert got == want


def test_fixed_window_matches_the_model(spark):
    rows = lines(8)
    df = frame(spark, "access_log", rows)
    w, state, want = 1_000_000, {}, {}
    for r in sorted({r["seq"]: r for r in rows}.values(), key=lambda r: (r["_t"], r["seq"])):
        start, n = state.get(r["client_ip"], (None, 0))
        if start is None or r["_t"] >= start + w:
            start, n = r["_t"], 0
        n += 1
        state[r["client_ip"]] = (start, n)
        want[r["seq"]] = (n, n <= 4)
    got = {r.seq: (r.n, r.allowed) for r in ratelimit.fixed_window_rate_limit(df, 4, w).collect()}
    assert got == want
