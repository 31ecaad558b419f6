"""Backward 24-hour dedup against a sequential model."""

from __future__ import annotations

import random

from eventide.operators.dedup import dedup_within

H = 3_600_000


def judge(spark, rows):
    df = spark.createDataFrame(rows, "log_time timestamp, partition int, offset long, event_id string, occurred_at long")
    return {r.offset: r.kept for r in dedup_within(df).collect()}


def model(rows, horizon=24 * H):
    kept, out = {}, {}
    for _, _, off, e, t in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        times = kept.setdefault(e, [])
        drop = any(t - horizon <= k <= t for k in times)
        out[off] = not drop
        if not drop:
            times.append(t)
    return out


def rows_of(times, base=None):
    import datetime as dt
    base = base or dt.datetime(2026, 3, 2)
    return [(base + dt.timedelta(seconds=i), 0, i, "e", t) for i, t in enumerate(times)]


def test_dropped_copies_do_not_extend_the_horizon(spark):
    assert judge(spark, rows_of([0, 20 * H, 40 * H])) == {0: True, 1: False, 2: True}


def test_looks_backward_only(spark):
    assert judge(spark, rows_of([10 * H, 5 * H])) == {0: True, 1: True}


def test_both_bounds_inclusive(spark):
    assert judge(spark, rows_of([0, 24 * H, 24 * H + 1])) == {0: True, 1: False, 2: True}


def test_random_logs_match_the_model(spark):
    import datetime as dt
    rnd = random.Random(3)
    ids = ["", "a", "b", "hot"] + [f"x{i}" for i in range(20)]
    rows = []
    for off in range(600):
        e = "hot" if rnd.random() < 0.33 else rnd.choice(ids)
        t = rnd.choice([0, -5]) if rnd.random() < 0.02 else rnd.randint(0, 100) * H // 2
        rows.append((dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=rnd.randint(0, 10**6)), rnd.randint(0, 3), off, e, t))
    assert judge(spark, rows) == model(rows)
