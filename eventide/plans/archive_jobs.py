"""Jobs over the event archive and the count table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.operators import archive as arch
from eventide.operators import ingest
from eventide.operators import log as log_ops
from eventide.plans import ingest_jobs
from eventide.sources import layouts, sinks
from eventide.sources.tables import read_table, table_path
from eventide.functions.timeutil import floor_timestamp
from eventide.session import work_dir


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def archive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.archive_count(_raw(spark, data_dir), _log(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.duplicate_audit(_raw(spark, data_dir))


def scan_archive(spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None,
                 types: Sequence[str] | None = None, start: int | None = None, end: int | None = None) -> DataFrame:
    return arch.scan_archive(_raw(spark, data_dir), ids, types, start, end)


def cluster_archive(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the archive by type and time, with Bloom filters on the id, as the table ``raw_events`` in ``out_dir``; return it.

    :func:`scan_archive` on ``out_dir`` then reads only the row groups that can match.
    """
    arch.clustered(_raw(spark, data_dir)).parquet(table_path(out_dir, "raw_events"))
    return _raw(spark, out_dir)


def archive_window_counts(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    return arch.archive_window_counts(_raw(spark, data_dir), minutes)


def count_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, "enriched_counts")
    return arch.count_table_audit(stored, arch.archive_window_counts(_raw(spark, data_dir), 1))


def archive_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.archive_type_mix(_raw(spark, data_dir))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users of each page per UTC day."""
    return arch.daily_page_views(_raw(spark, data_dir))


def archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many logged events the archive still lacked in each minute, and since when."""
    return arch.archive_backlog(_log(spark, data_dir), _raw(spark, data_dir))


def daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing figures: purchases and their total amount per UTC day and currency."""
    return arch.daily_purchases(_raw(spark, data_dir))


def archive_raw_events(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       index_dir: str | None = None) -> DataFrame:
    """Load the raw topic into the archive: one new row per event id that it lacks.

    New rows go to the table ``raw_events`` in ``out_dir``, clustered by type and time, records with an over-long id or
    type to ``quarantined_records`` beside it. A second load into the same folder adds nothing. With ``index_dir``, an
    index of archived ids is kept there (built on the first load), and the ids of a load are looked up in it
    instead of the archive. Returns the whole archive.
    """
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "archive"))
    log, archive = _log(spark, data_dir), _raw(spark, data_dir).select(*arch.ARCHIVE_COLUMNS)
    out.add("quarantined_records", arch.raw_topic_events(log).filter(~arch.fits_archive()), ["topic", "partition", "offset"])
    if index_dir is None:
        fresh = arch.new_rows(log, archive).select(*arch.ARCHIVE_COLUMNS)
        out.add("raw_events", fresh, ["event_id"], write=arch.clustered)
    else:
        seen = layouts.seen_ids(spark, index_dir, archive)
        firsts = sinks.staged(arch.first_records(log), "first-records")
        fresh = firsts.join(seen.held(firsts), "event_id", "left_anti").withColumn("created_at", F.current_timestamp())
        fresh = fresh.select(*arch.ARCHIVE_COLUMNS)
        out.add("raw_events", fresh, ["event_id"], write=arch.clustered)
        seen.add(firsts)
    return sinks.archive_append(archive, out.table("raw_events", fresh.schema))


def check_constraints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What would break the archive's constraints. The records go to the table ``violating_records`` in ``out_dir``, each once."""
    events = arch.raw_topic_events(_log(spark, data_dir))
    found = sinks.staged(arch.check_constraints(events, _raw(spark, data_dir)), "violations")
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "constraints"))
    out.add("violating_records", events.join(found.select("partition", "offset"), ["partition", "offset"], "left_semi"), ["partition", "offset"])
    return found


def evolve_sink(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the raw topic into a catalog table, with each record's topic, partition and offset.

    ``table`` is created from the archive if it doesn't exist, gets the columns that it lacks, and only ids that it
    lacks are added. By default it is a new one in the work folder. Returns the whole table.
    """
    table = table or layouts.new_table_name("archive")
    if not spark.catalog.tableExists(table):
        layouts.append_by_name(spark, table, _raw(spark, data_dir), path=work_dir(spark, "evolving-archive"))
    fresh = arch.new_rows(_log(spark, data_dir), spark.table(table), extra_columns=("topic",))
    columns = [*arch.ARCHIVE_COLUMNS, "topic", "partition", "offset"]
    layouts.append_by_name(spark, table, fresh.select(*columns))
    return spark.table(table).select(*columns)


def count_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> layouts.CountTable:
    """The count table in ``out_dir``; a new one starts with the landed counts."""
    table = layouts.CountTable(spark, out_dir or work_dir(spark, "count-table"))
    if table.is_new():
        table.upsert(read_table(spark, data_dir, "enriched_counts"))
    return table


def upsert_enriched_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stream job's counts into the count table in ``out_dir`` and return the table.

    Only days with a changed count are written, and a repeated run writes nothing.
    """
    from eventide.plans.pipeline import stream_job_counts
    table = count_table(spark, data_dir, out_dir)
    table.upsert(stream_job_counts(_log(spark, data_dir)))
    return table.read()


def raw_events_by_month(spark: SparkSession, data_dir: str, keep_from: str = "2026-03") -> DataFrame:
    """Write the archive by UTC month, drop months before ``keep_from`` whole, read back."""
    store = sinks.PartitionedStore(spark, work_dir(spark, "archive-by-month"), "month")
    store.append(arch.with_month(_raw(spark, data_dir)))
    store.drop_partitions([m for m in store.partitions() if m < keep_from])
    out = store.read()
    cols = ["month", *arch.ARCHIVE_COLUMNS]
    if out is None:
        return arch.with_month(_raw(spark, data_dir)).limit(0).select(*cols)
    return out.select(F.col("month").cast("string").alias("month"), *arch.ARCHIVE_COLUMNS)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = ingest_jobs.ingest_verdicts(spark, data_dir).filter(F.col("result") == ingest.SUCCESS)
    return arch.delivery_reconciliation(accepted, _raw(spark, data_dir))


def delivery_gaps_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = (ingest_jobs.ingest_verdicts(spark, data_dir).filter(F.col("result") == ingest.SUCCESS)
                .select("event_id", "event_type", "received_at"))
    rec = arch.delivery_reconciliation(accepted, _raw(spark, data_dir))
    joined = accepted.join(rec, "event_id")
    return (joined.groupBy(floor_timestamp(F.col("received_at"), 3_600).alias("hour"), "event_type").agg(
        F.count_distinct("event_id").alias("accepted"),
        F.count_distinct(F.when(~F.col("delivered"), F.col("event_id"))).alias("missing"))
        .withColumn("missing_share", F.col("missing") / F.col("accepted")))


def replay_archive_to_log(spark: SparkSession, data_dir: str, start: int | None = None,
                          end: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Re-encode an archive range as log records and run the stream job over them.

    Archive load order ``(created_at, event_id)`` stands for log order. The
    records go through the same framing and decoding as live log records. The
    counts are merged into the count table in ``out_dir``, see :func:`count_table`.
    """
    picked = arch.one_per_id(arch.scan_archive(_raw(spark, data_dir), start=start, end=end))
    replay_log = picked.select(
        F.lit(log_ops.RAW_TOPIC).alias("topic"),
        F.col("event_id").alias("_order_id"),
        F.col("created_at").alias("log_time"),
        F.encode(F.col("event_id"), "UTF-8").alias("key"),
        avro.encode_raw_event(F.col("event_id"), F.col("event_type"), F.col("occurred_at"),
                              F.col("payload")).alias("value"))
    decoded = log_ops.decoded_log(replay_log).filter(F.col("status") == "ok").select(
        "log_time", "_order_id", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.coalesce("event_id", F.lit("")).alias("event_id"),
        F.coalesce("event_type", F.lit("")).alias("event_type"),
        F.coalesce("occurred_at", F.lit(0).cast("bigint")).alias("occurred_at"))
    from eventide.operators import dedup as dedup_ops
    from eventide.operators import windows
    from eventide.session import materialize
    order = ("log_time", "_order_id")
    kept = materialize(dedup_ops.dedup_within(decoded, order=order).filter("kept").drop("kept"))
    marked = windows.mark_late(kept, 1, order=order)
    counts = sinks.staged(windows.counted_windows(marked), "replayed-counts")
    count_table(spark, data_dir, out_dir).upsert(counts)
    return counts
