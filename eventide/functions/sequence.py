"""Ordered scans per key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(t)`` puts a whole key in one task; a load
generator holding a third of all rows would then run on one core. These
helpers cut each key's timeline into time buckets and work in two phases:

1. inside each (key, bucket) - an ordinary window, many tasks per key;
2. across buckets - a small per-(key, bucket) summary table whose running
   values are carried into the next bucket with a join.

They give ``previous`` (the prior row's time in order) and running maxima, and
from those *segments*: maximal stretches of a key's rows with no gap at or
above a threshold. When a stateful rule is known to reset after such a gap
(a token bucket refills completely, a fixed window has surely expired), each
segment can be folded independently, in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timeutil import floor_div


def _null_safe_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by (value or '', is-null flag) so joins and windows agree on nulls."""
    cols = []
    for k in keys:
        rows = rows.withColumns({f"_k_{k}": F.coalesce(F.col(k).cast("string"), F.lit("")),
                                 f"_n_{k}": F.col(k).isNull()})
        cols += [f"_k_{k}", f"_n_{k}"]
    return rows, cols


def _with_carry(rows: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Join each row to the max of ``value`` over all earlier buckets of its key.

    The per-(key, bucket) summary is a partial aggregate; its running max over
    buckets is a window over that small table. The join is an equi-join on
    (key, bucket): its shuffle of the rows is the same partitioning the
    within-bucket window needs, so the rows move once. AQE turns it into a
    broadcast join when the summary turns out small at run time.
    """
    summary = rows.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket", F.max("_bmax").over(w).alias(out))
    return rows.join(carry, [*keys, "_bucket"], "left")


def with_bucket(rows: DataFrame, time_us: Column, bucket_us: int) -> DataFrame:
    return rows.withColumn("_bucket", floor_div(time_us, bucket_us))


def running_max(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                include_current: bool) -> DataFrame:
    """Running max of ``value`` per key in ``order``; rows must carry ``_bucket``.

    Buckets must be non-decreasing along ``order``.
    """
    rows, nk = _null_safe_keys(rows, keys)
    joined = _with_carry(rows, nk, value, "_carry")
    end = 0 if include_current else -1
    within = F.max(value).over(Window.partitionBy(*nk, "_bucket").orderBy(*order)
                               .rowsBetween(Window.unboundedPreceding, end))
    return joined.withColumn(out, F.greatest(F.col("_carry"), within)).drop("_carry", *nk)


def previous_time(rows: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str, out: str) -> DataFrame:
    """The previous row's ``time_col`` per key in ``order`` (null for the first)."""
    rows, nk = _null_safe_keys(rows, keys)
    joined = _with_carry(rows, nk, time_col, "_carry")
    lag = F.lag(time_col).over(Window.partitionBy(*nk, "_bucket").orderBy(*order))
    return joined.withColumn(out, F.coalesce(lag, F.col("_carry"))).drop("_carry", *nk)


def segments(rows: DataFrame, keys: Sequence[str], time_us: str, tiebreak: str, gap_us: int,
             bucket_us: int | None = None, strict: bool = False) -> DataFrame:
    """Add ``segment``: the time of the row that opened the row's segment.

    A row opens a segment when it is its key's first row or follows the
    previous row by at least ``gap_us`` (more than, with ``strict``).
    """
    bucket_us = bucket_us or max(gap_us, 1_000_000)
    order = [time_us, tiebreak]
    b = with_bucket(rows, F.col(time_us), bucket_us)
    b = previous_time(b, keys, order, time_us, "_prev")
    gap = F.col(time_us) - F.col("_prev")
    opens = F.col("_prev").isNull() | ((gap > gap_us) if strict else (gap >= gap_us))
    b = b.withColumn("_open_at", F.when(opens, F.col(time_us)))
    b = running_max(b, keys, order, "_open_at", "segment", include_current=True)
    return b.drop("_bucket", "_prev", "_open_at")


def full_bucket_segments(rows: DataFrame, keys: Sequence[str], time_us: str, tiebreak: str, rate: Fraction, bucket_us: int) -> DataFrame:
    """Add ``segment``: the time of the last row, up to this one, at which a token bucket is surely full.

    The bucket gains ``rate`` millionths of a token per microsecond. If every request took one, also those that are refused, it
    would hold least. That bound is full at each row whose gain since the key's first row, less a token for each row
    before it, is the largest so far; then the real bucket is full too. So a key that is never idle is cut as well, wherever
    it has kept below the rate for long enough. Rows are numbered and compared per time bucket first, then across them.
    """
    order = [time_us, tiebreak]
    b, nk = _null_safe_keys(with_bucket(rows, F.col(time_us), bucket_us), keys)
    within = Window.partitionBy(*nk, "_bucket").orderBy(*order)
    token = F.lit(Decimal(1_000_000 * rate.denominator)).cast("decimal(18,0)")
    gained = F.col(time_us).cast("decimal(19,0)") * F.lit(Decimal(rate.numerator)).cast("decimal(18,0)")
    b = b.withColumn("_gain", (gained - F.row_number().over(within).cast("decimal(19,0)") * token).cast("decimal(38,0)"))
    earlier = Window.partitionBy(*nk).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = b.groupBy(*nk, "_bucket").agg(F.count("*").alias("_n"), F.max("_gain").alias("_top"))
    summary = summary.withColumn("_taken", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("decimal(19,0)") * token)
    summary = summary.withColumn("_least", F.max(F.col("_top") - F.col("_taken")).over(earlier) + F.col("_taken"))
    b = b.join(summary.select(*nk, "_bucket", "_least"), [*nk, "_bucket"], "left")
    largest = F.greatest("_least", F.max("_gain").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    b = b.withColumn("_open_at", F.when(F.coalesce(F.col("_gain") >= largest, F.lit(True)), F.col(time_us))).drop(*nk)
    b = running_max(b, keys, order, "_open_at", "segment", include_current=True)
    return b.drop("_bucket", "_gain", "_least", "_open_at")


def fold_segments(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  fold: Callable[[pd.DataFrame, dict], pd.DataFrame], out_schema: T.StructType) -> DataFrame:
    """Run ``fold(batch, state)`` over rows grouped by (keys, segment) in ``order``.

    Rows are hash-partitioned on (keys, segment) and sorted, then streamed
    through ``mapInPandas``; ``state`` holds only the current segment's state,
    keyed by ``state['segment_key']``. Segments of one key land in different
    tasks, so a hot key is spread over the cluster.
    """
    group = [*keys, "segment"]
    ordered = rows.repartition(*group).sortWithinPartitions(*group, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for pdf in batches:
            yield fold(pdf, state)

    return ordered.mapInPandas(run, out_schema)
