"""Per-key rate limiting over request logs: token bucket, sliding and fixed windows.

All three take requests with a key, a timestamp and a unique ``seq`` (lines
with the same seq are one request) and judge each request exactly.

* ``throttle`` - token bucket with rate r per second and burst b. Tokens are
  kept in micro-token integers (1 token = 10^6), so refills of ``r * dt`` with
  microsecond ``dt`` are exact. Wherever the bucket is surely full, what came
  before doesn't matter, so each key's timeline splits into independent
  segments that are folded in parallel, also for a client that is never idle.
* ``sliding_rate_limit`` - count in the trailing window ``(t - w, t]``. Rows
  are bucketed by ``w`` and each row is copied once into the next bucket, so a
  bounded range frame inside (key, bucket) sees everything it needs; no task
  ever holds a whole key.
* ``fixed_window_rate_limit`` - counting windows opened by the key's first
  request; a gap of at least ``w`` always opens a new window, which again
  splits the timeline into independent segments.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import sequence
from eventide.functions.timeutil import floor_div

MICRO = 1_000_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per seq (lines shipped twice are copies)."""
    return lines.dropDuplicates(["seq"])


def _prepared(lines: DataFrame, key: str, carry: tuple[str, ...]) -> DataFrame:
    cols = ["seq", key, "ts", *[c for c in carry if c not in ("seq", key, "ts")]]
    return distinct_lines(lines.select(*cols)).withColumn("_ts_us", F.unix_micros("ts"))


def throttle(lines: DataFrame, rate: int | Fraction = 2_500, burst: int = 5_000, key: str = "client_ip",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """allowed and status_if_throttled (429 or null) per distinct request."""
    rate = Fraction(rate)
    cap = burst * MICRO
    refill_gap_us = int(-(-Fraction(burst * MICRO) // rate))  # ceil(b / r) in microseconds
    rows = sequence.full_bucket_segments(_prepared(lines, key, carry), [key], "_ts_us", "seq", rate, max(refill_gap_us, MICRO))
    out_fields = [f for f in rows.schema.fields if f.name not in ("_ts_us", "segment")]
    schema = T.StructType(out_fields + [T.StructField("allowed", T.BooleanType(), False)])
    names = [f.name for f in out_fields]
    integral = rate.denominator == 1
    r_int = int(rate)

    def fold(pdf: pd.DataFrame, state: dict) -> pd.DataFrame:
        allowed = []
        keys = pdf[key].tolist()
        segs = pdf["segment"].tolist()
        times = pdf["_ts_us"].tolist()
        for k, s, t in zip(keys, segs, times):
            if state.get("seg") != (k, s):
                state["seg"] = (k, s)
                level, last = cap, t
            else:
                level, last = state["level"], state["last"]
                dt = t - last
                gain = dt * r_int if integral else int(rate * dt)
                if integral:
                    level = min(cap, level + gain)
                else:
                    level = min(Fraction(cap), Fraction(level) + rate * dt)
            ok = level >= MICRO
            if ok:
                level -= MICRO
            allowed.append(ok)
            state["level"], state["last"] = level, t
        out = pdf[names].copy()
        out["allowed"] = allowed
        return out

    judged = sequence.fold_segments(rows, [key], ["_ts_us", "seq"], fold, schema)
    return judged.withColumn("status_if_throttled", F.when(~F.col("allowed"), F.lit(429)).cast("int"))


def sliding_rate_limit(lines: DataFrame, limit: int, window_us: int, key: str = "client_ip") -> DataFrame:
    """n = requests of the key in (t - w, t] up to this one; allowed = n <= limit."""
    rows = _prepared(lines, key, ())
    members = rows.withColumns({"_b": floor_div(F.col("_ts_us"), window_us), "_ghost": F.lit(False)})
    ghosts = rows.withColumns({"_b": floor_div(F.col("_ts_us"), window_us) + 1, "_ghost": F.lit(True)})
    both = members.unionByName(ghosts)
    earlier = F.count(F.lit(1)).over(
        Window.partitionBy(key, "_b").orderBy("_ts_us").rangeBetween(-(window_us - 1), -1))
    ties = F.row_number().over(Window.partitionBy(key, "_b", "_ts_us").orderBy("_ghost", "seq"))
    counted = both.withColumns({"_earlier": earlier, "_tie": ties}).filter(~F.col("_ghost"))
    n = (F.col("_earlier") + F.col("_tie")).cast("bigint")
    return counted.select("seq", key, n.alias("n"), (n <= limit).alias("allowed"))


def fixed_window_rate_limit(lines: DataFrame, limit: int, window_us: int, key: str = "client_ip") -> DataFrame:
    """window_start, n (position in the window) and allowed per distinct request."""
    rows = sequence.segments(_prepared(lines, key, ()), [key], "_ts_us", "seq", window_us)
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField(key, T.StringType()),
        T.StructField("_window_us", T.LongType()), T.StructField("n", T.LongType()),
    ])

    def fold(pdf: pd.DataFrame, state: dict) -> pd.DataFrame:
        starts, ns = [], []
        for k, s, t in zip(pdf[key].tolist(), pdf["segment"].tolist(), pdf["_ts_us"].tolist()):
            if state.get("seg") != (k, s) or t >= state["start"] + window_us:
                state["seg"], state["start"], state["n"] = (k, s), t, 0
            state["n"] += 1
            starts.append(state["start"])
            ns.append(state["n"])
        return pd.DataFrame({"seq": pdf["seq"], key: pdf[key], "_window_us": starts, "n": ns})

    judged = sequence.fold_segments(rows, [key], ["_ts_us", "seq"], fold, schema)
    return judged.select("seq", key, F.timestamp_micros("_window_us").alias("window_start"), "n",
                         (F.col("n") <= limit).alias("allowed"))
