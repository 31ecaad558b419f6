"""Load landed requests into every table behind ingest, in one run that can be repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import archive, ingest
from eventide.operators import log as log_ops
from eventide.plans.ingest_jobs import counts_in_arrival_order, publish_verdicts
from eventide.session import work_dir
from eventide.sources import sinks
from eventide.sources.tables import read_table


def merge_counts(out: sinks.LoadFolder, stored: DataFrame, fresh: DataFrame) -> None:
    """Add the windows whose count is new or differs from the newest one to the table ``enriched_counts``.

    Of a window's rows, the one with the latest updated_at holds.
    """
    keys = list(sinks.COUNT_KEYS)
    rows = stored.select(*keys, "event_count", "updated_at")
    rows = rows.unionByName(out.table("enriched_counts", rows.schema))
    newest = rows.groupBy(*keys).agg(F.max_by("event_count", "updated_at").alias("_count"), F.max("updated_at").alias("_at"))
    changed = fresh.join(newest, keys, "left").filter(~F.col("event_count").eqNullSafe(F.col("_count")))
    later = F.greatest(F.current_timestamp(), F.col("_at") + F.expr("INTERVAL 1 MICROSECOND"))
    out.add("enriched_counts", changed.select(*keys, "event_count", later.alias("updated_at")))


def load_landed_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what ingest makes of the landed requests, and say per event type where they ended.

    Tables in ``out_dir``: ``event_log`` (framed records by topic), ``dead_letters`` (body and reason), ``raw_events``
    (rows that the archive lacks), ``quarantined_events`` (id or type too long for the archive) and
    ``enriched_counts`` (changed windows). A second run into the same folder adds nothing.

    Returns event_type (null: none was read), landed, accepted, duplicates, rejected, archived and counted.
    """
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "landed"))
    verdicts = publish_verdicts(spark, data_dir, out)

    raw = verdicts.filter((F.col("result") == ingest.SUCCESS) & (F.col("topic") == log_ops.RAW_TOPIC))
    columns = ["event_id", "event_type", "occurred_at", "payload"]
    out.add("quarantined_events", raw.filter(~archive.fits_archive()).select("seq", *columns), ["seq"])
    held = read_table(spark, data_dir, "raw_events").select("event_id")
    fresh = raw.filter(archive.fits_archive()).select(*columns, F.current_timestamp().alias("created_at"))
    added = out.add("raw_events", fresh.join(held, "event_id", "left_anti"), ["event_id"])

    counts = sinks.staged(counts_in_arrival_order(verdicts), "landed-counts")
    merge_counts(out, read_table(spark, data_dir, "enriched_counts"), counts)

    landed = verdicts.groupBy("event_type").agg(
        F.count("*").alias("landed"),
        F.count_if(F.col("result") == ingest.SUCCESS).alias("accepted"),
        F.count_if(F.col("result") == ingest.DUPLICATE).alias("duplicates"))
    archived = added.groupBy("event_type").agg(F.count("*").alias("archived"))
    counted = counts.groupBy("event_type").agg(F.sum("event_count").alias("counted"))
    return landed.join(archived, "event_type", "left").join(counted, "event_type", "left").select(
        "event_type", "landed", "accepted", "duplicates",
        (F.col("landed") - F.col("accepted") - F.col("duplicates")).alias("rejected"),
        F.coalesce("archived", F.lit(0)).cast("bigint").alias("archived"),
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"))
