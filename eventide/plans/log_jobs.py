"""Jobs over the event log: codecs, projections and the stream job in batch form.

Each function takes a session and a data folder holding the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import quantiles
from eventide.functions.timeutil import epoch_ms, floor_timestamp
from eventide.operators import dedup as dedup_ops
from eventide.operators import log as log_ops
from eventide.operators import windows
from eventide.plans.pipeline import Pipeline, Step, stream_job_counts
from eventide.session import materialize, work_dir
from eventide.sources import sinks
from eventide.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.project_events(_log(spark, data_dir))


def decode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.decode_log(_log(spark, data_dir))


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def filter_by_type(spark: SparkSession, data_dir: str, allowed: Sequence[str] | None = None) -> DataFrame:
    ev = log_ops.filter_by_type(_events(spark, data_dir), allowed)
    return ev.select("partition", "offset", "event_id", "event_type", "occurred_at", "payload")


def encode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.encode_log(read_table(spark, data_dir, "raw_events"))


def trace_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.trace_headers(_log(spark, data_dir))


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.compact_log(_log(spark, data_dir))


def log_retention(spark: SparkSession, data_dir: str, now=None,
                  retention_ms: int = log_ops.RETENTION_MS) -> DataFrame:
    from eventide.sources import sinks
    return sinks.expire_log(spark, _log(spark, data_dir), now, retention_ms).select("topic", "partition", "offset")


def tumbling_count(spark: SparkSession, data_dir: str, minutes: int = 1, time_col: str = "occurred_at") -> DataFrame:
    return windows.tumbling_count(_events(spark, data_dir), minutes, time_col)


def count_by_field(spark: SparkSession, data_dir: str, field: str = "eventType") -> DataFrame:
    return windows.tumbling_count(_events(spark, data_dir), 1, "occurred_at",
                                  windows.group_column(field), out_col="group_value")


def _kept(spark: SparkSession, data_dir: str, horizon_ms: int = dedup_ops.HORIZON_MS) -> DataFrame:
    ev = _events(spark, data_dir).select("partition", "offset", "log_time", "event_id", "event_type", "occurred_at")
    return materialize(dedup_ops.dedup_within(ev, horizon_ms))


def dedup_within(spark: SparkSession, data_dir: str, horizon_ms: int = dedup_ops.HORIZON_MS) -> DataFrame:
    ev = _events(spark, data_dir).select("partition", "offset", "log_time", "event_id", "occurred_at")
    return dedup_ops.dedup_within(ev, horizon_ms).select("partition", "offset", "event_id", "occurred_at", "kept")


def _marked(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    kept = _kept(spark, data_dir).filter("kept").drop("kept")
    return windows.mark_late(kept, minutes)


def late_events(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    return _marked(spark, data_dir, minutes).select(
        "partition", "offset", "event_type", "occurred_at", "window_start", "clock", "late")


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.count_updates(_marked(spark, data_dir)).select(
        "partition", "offset", "event_type", "window_start", "running_count")


def final_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.final_window_counts(_marked(spark, data_dir))


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_job_counts(_log(spark, data_dir))


def run_configured_steps(spark: SparkSession, data_dir: str, steps: Sequence[Step | str] = ("dedup",),
                         group_by: str = "eventType", minutes: int = 1) -> DataFrame:
    return Pipeline(list(steps), group_by, minutes).counts(_events(spark, data_dir))


def publish_counts(spark: SparkSession, data_dir: str, schema_id: int = 2, out_dir: str | None = None) -> DataFrame:
    """The stream job's counts as log records, also written to the table ``event_log`` in ``out_dir``, by topic.

    A repeated run publishes only windows whose count has changed.
    """
    records = log_ops.count_records(stream_job_counts(_log(spark, data_dir)), schema_id).select(
        "event_type", "window_start", "topic", "key", "value")
    records = sinks.staged(records, "count-records")
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "counts-topic"))
    out.add("event_log", records, ["event_type", "window_start", "value"], partition_by=["topic"])
    return records


def event_delay_profile(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles (log_time - occurred_at) per type and log hour."""
    ev = _events(spark, data_dir).withColumns({
        "delay_ms": epoch_ms(F.col("log_time")).cast("double") - F.col("occurred_at").cast("double"),
        "hour": floor_timestamp(F.col("log_time"), 3_600),
    })
    return (ev.groupBy("event_type", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        quantiles.approx(F.col("delay_ms"), [0.5, 0.95, 0.99], accuracy).alias("_q"))
        .select("event_type", "hour", "events", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                F.col("_q")[2].alias("p99_ms")))
