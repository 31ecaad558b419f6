"""Tumbling window counts with zero-grace late handling, in batch form.

Windows are epoch-aligned ``[start, start + N minutes)`` on an epoch-ms time.
An event is *late* when its window end is at or before its group's clock: the
largest time among earlier rows of the same group in log order (late rows
included). The clock is a running maximum in log order, computed in two phases
so a group with a third of all rows is still spread over many tasks:

1. per (group, log-time bucket) maximum - a partial aggregate;
2. the carry into each bucket - a running max over the small bucket table;
3. inside each (group, bucket) a running max over earlier rows, combined with
   the carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import sequence
from eventide.functions.timeutil import MINUTE_MS, epoch_ms, floor_div, floor_ms
from eventide.operators.log import LOG_ORDER

GROUP_FIELDS = {"eventType": "event_type", "eventId": "event_id", "payload": "payload"}


def group_column(field: str | None) -> str:
    """Column for a group field name; any unknown name means event_type."""
    return GROUP_FIELDS.get(field or "eventType", "event_type")


def window_start(time: Column, minutes: int = 1) -> Column:
    return floor_ms(time, minutes * MINUTE_MS)


def tumbling_count(events: DataFrame, minutes: int = 1, time_col: str = "occurred_at",
                   group_col: str = "event_type", out_col: str | None = None) -> DataFrame:
    """Rows per (group, window_start); no late dropping, empty windows give no row."""
    t = F.col(time_col) if time_col != "log_time" else epoch_ms(F.col("log_time"))
    return (events.groupBy(F.col(group_col).alias(out_col or group_col), window_start(t, minutes).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def running_clock(rows: DataFrame, group_col: str, time_col: str = "occurred_at",
                  order: Sequence[str] = LOG_ORDER, bucket_ms: int = MINUTE_MS,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``clock``: the max ``time_col`` of earlier rows of the same group in ``order``.

    Rows are bucketed by ``bucket`` (default: ``order[0]``, a timestamp, in
    ``bucket_ms`` slices); buckets must be non-decreasing along ``order``.
    Null for a group's first row.
    """
    if bucket is None:
        bucket = floor_div(epoch_ms(F.col(order[0])), bucket_ms)
    bucketed = rows.withColumn("_bucket", bucket)
    return sequence.running_max(bucketed, [group_col], order, time_col, "clock", include_current=False).drop("_bucket")


def mark_late(rows: DataFrame, minutes: int = 1, group_col: str = "event_type", time_col: str = "occurred_at",
              order: Sequence[str] = LOG_ORDER, bucket: Column | None = None) -> DataFrame:
    """Add window_start, clock and late (zero grace, one clock per group)."""
    with_clock = running_clock(rows, group_col, time_col, order, bucket=bucket)
    ws = window_start(F.col(time_col), minutes)
    width = minutes * MINUTE_MS  # windows are compared by number, as their ends may not fit 64 bits
    late = floor_div(F.col(time_col), width) < floor_div(F.col("clock"), width)
    return with_clock.withColumn("window_start", ws).withColumn("late", F.coalesce(late, F.lit(False)))


def counted_windows(marked: DataFrame, group_col: str = "event_type", out_col: str | None = None) -> DataFrame:
    """Counts per window of the rows that are not late."""
    return (marked.filter(~F.col("late"))
            .groupBy(F.col(group_col).alias(out_col or group_col), "window_start")
            .agg(F.count(F.lit(1)).alias("event_count")))


def count_updates(marked: DataFrame, group_col: str = "event_type", order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """One update per counted row: the window's running count up to that row.

    Partitioned by (group, window), so every window is its own small task group.
    """
    w = Window.partitionBy(group_col, "window_start").orderBy(*order)
    return (marked.filter(~F.col("late"))
            .withColumn("running_count", F.row_number().over(w).cast("bigint")))


def closing_rows(marked: DataFrame, open_windows: DataFrame, minutes: int = 1, group_col: str = "event_type",
                 order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """For each open window, the first row of ``marked`` that closes it (or no row).

    A window closes at the first row of its group whose time reaches the window
    end. Because the clock is monotone in log order, that is the first row whose
    running maximum ``M = max(clock, time)`` reaches the end. Per group only the
    first row per value of ``floor(M / width)`` matters (a partial aggregate, at
    most one row per group and window width); each window is matched to the
    smallest such value at or past its end by a sorted scan over that small
    table. Returns (group, window_start, closed_by) for windows that close.
    """
    width = minutes * MINUTE_MS
    m = F.greatest(F.col("clock"), F.col("occurred_at"))
    steps = (marked.withColumn("_g", floor_div(m, width))
             .groupBy(group_col, "_g").agg(F.min(F.struct(*order)).alias("_pos")))
    wins = open_windows.select(group_col, "window_start",
                               (floor_div(F.col("window_start"), width) + 1).alias("_g"), F.lit(0).alias("_kind"),
                               F.lit(None).cast(steps.schema["_pos"].dataType).alias("_pos"))
    marks = steps.select(group_col, F.lit(None).cast("bigint").alias("window_start"), "_g", F.lit(1).alias("_kind"),
                         "_pos")
    # from the last window back: a frame that only grows is scanned once
    scan = Window.partitionBy(group_col).orderBy(F.desc("_g"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = wins.unionByName(marks).withColumn("_close", F.last("_pos", ignorenulls=True).over(scan))
    return (matched.filter((F.col("_kind") == 0) & F.col("_close").isNotNull())
            .select(group_col, "window_start", F.col("_close").alias("closed_by")))


def final_window_counts(marked: DataFrame, minutes: int = 1, group_col: str = "event_type",
                        order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """One row per counted window with the record that closed it (nulls if still open)."""
    counts = counted_windows(marked, group_col)
    closes = closing_rows(marked, counts, minutes, group_col, order)
    return counts.join(closes, [group_col, "window_start"], "left").select(
        group_col, "window_start", "event_count",
        F.col("closed_by.partition").alias("closed_by_partition"),
        F.col("closed_by.offset").alias("closed_by_offset"))
