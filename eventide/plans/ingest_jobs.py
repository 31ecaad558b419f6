"""Jobs over landed requests: the ingest verdict chain and its views.

Each function takes a session and a data folder holding the landed tables and
returns a DataFrame. The registry is resolved from ``event_types`` with the
last valid entry per name winning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.functions.joins import bounded_broadcast
from eventide.functions.timeutil import floor_div
from eventide.operators import dedup as dedup_ops
from eventide.operators import ingest, windows
from eventide.operators import log as log_ops
from eventide.session import materialize, work_dir
from eventide.sources import layouts, sinks
from eventide.sources.registry import invalid_registry_entries, registry_from_entries, registry_table
from eventide.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_table(read_table(spark, data_dir, "event_types"))


def registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The effective registry. Ignored entries go to the table ``ignored_entries`` in ``out_dir``, each once, with the reason."""
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "registry"))
    out.add("ignored_entries", invalid_registry_entries(read_table(spark, data_dir, "event_types")), ["entry_id"])
    return _registry(spark, data_dir)


def body_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.body_gate(_requests(spark, data_dir))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_envelope(_requests(spark, data_dir))


def require_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.require_envelope(_requests(spark, data_dir))


def default_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.default_event_time(_requests(spark, data_dir))


def lookup_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.lookup_event_type(_requests(spark, data_dir), _registry(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_payloads(_requests(spark, data_dir), _registry(spark, data_dir))


def enrich_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.enrich_purchase(_requests(spark, data_dir), _registry(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedup_first(_requests(spark, data_dir), _registry(spark, data_dir))


def ingest_verdicts(spark: SparkSession, data_dir: str, **chain_options) -> DataFrame:
    """The full verdict frame (request columns, verdict and internal flags)."""
    return ingest.verdicts(_requests(spark, data_dir), _registry(spark, data_dir), **chain_options)


def publish_verdicts(spark: SparkSession, data_dir: str, out: sinks.LoadFolder) -> DataFrame:
    """Write accepted events as framed records to ``event_log``, by topic, and rejected requests to ``dead_letters``.

    Returns the verdicts, with received_at, client_ip, published and the bodies of rejected requests.
    """
    body = F.when(F.col("result").isin(*ingest.REJECTED), F.col("body")).alias("body")
    verdicts = sinks.staged(ingest_verdicts(spark, data_dir).select(
        *ingest.VERDICT_COLUMNS, "received_at", "client_ip", "published", body), "verdicts")
    out.add("event_log", log_ops.route_events(verdicts.filter("published")), ["seq"], partition_by=["topic"])
    out.add("dead_letters", ingest.dead_letters(verdicts), ["seq"])
    return verdicts


def ingest_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request's verdict. Log records and dead letters go to tables in ``out_dir``; a repeated run adds nothing."""
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "ingest"))
    return publish_verdicts(spark, data_dir, out).select(*ingest.VERDICT_COLUMNS)


def minute_counts_from_requests(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Valid, distinct events per type and minute, straight from landed requests."""
    return ingest.minute_counts(ingest_verdicts(spark, data_dir), minutes)


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outcome_tally(ingest_verdicts(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected requests with their body and reason to the table ``dead_letters`` in ``out_dir``; return it."""
    letters = ingest.dead_letters(ingest_verdicts(spark, data_dir))
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "dead-letters"))
    out.add("dead_letters", letters, ["seq"])
    return out.table("dead_letters", letters.schema)


def publish_accepted_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a framed log record for each accepted event to the table ``event_log`` in ``out_dir``, by topic; return it."""
    accepted = ingest_verdicts(spark, data_dir).filter(F.col("published"))
    records = log_ops.route_events(accepted, avro.RAW_EVENT_SCHEMA_ID)
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "event-log"))
    out.add("event_log", records, ["seq"], partition_by=["topic"])
    return out.table("event_log", records.schema)


def dedup_against_seen(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Success rows whose id the archive already holds become duplicates.

    Ids are looked up in the index of archived ids in ``index_dir``, which archive loads keep; a new one is built from the archive.
    """
    seen = layouts.seen_ids(spark, index_dir or work_dir(spark, "seen-ids"), read_table(spark, data_dir, "raw_events"))
    ok = ingest_verdicts(spark, data_dir).filter(F.col("result") == ingest.SUCCESS)
    ok = sinks.staged(ok.select("seq", "event_id"), "accepted-ids")
    marked = ok.join(seen.held(ok).withColumn("_seen", F.lit(True)), "event_id", "left").withColumn("seen_before", F.col("_seen").isNotNull())
    result = F.when(F.col("seen_before"), F.lit(ingest.DUPLICATE)).otherwise(F.lit(ingest.SUCCESS))
    return marked.select("seq", "event_id", "seen_before", result.alias("result"),
                         ingest.status_of(result).alias("status"))


def with_outage(rows: DataFrame, outages: DataFrame) -> DataFrame:
    """Add in_outage: whether received_at lies in [started_at, ended_at) of an outage of the row's topic.

    Outages of a topic that overlap are merged first, so a row meets one at most.
    """
    end = F.coalesce("ended_at", F.lit("9999-12-31").cast("timestamp"))
    spans = outages.select(F.col("topic"), F.col("started_at").alias("_from"), end.alias("_to")).filter("_from < _to")
    by_topic = Window.partitionBy("topic").orderBy("_from", "_to")
    reached = F.max("_to").over(by_topic.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("_from") > F.col("_reached"), F.lit(True)).cast("int")
    merged = (spans.withColumn("_reached", reached).withColumn("_run", F.sum(opens).over(by_topic.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(F.col("topic").alias("_topic"), "_run").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")).drop("_run"))
    during = (F.col("topic") == F.col("_topic")) & (F.col("received_at") >= F.col("_from")) & (F.col("received_at") < F.col("_to"))
    return rows.join(bounded_broadcast(merged), during, "left").withColumn("in_outage", F.col("_topic").isNotNull()).drop("_topic", "_from", "_to")


def verdicts_with_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for publishing, with the result that broker outages leave them.

    A candidate is a duplicate only when an *earlier successful* candidate holds
    its id. Success itself depends on not being in an outage, which is a
    per-row fact, so: success = not in outage and no earlier success; the
    earliest non-outage candidate per id is therefore the one success.
    """
    candidates = ingest_verdicts(spark, data_dir, dedup=False).filter(F.col("result") == ingest.SUCCESS)
    outages = read_table(spark, data_dir, "publish_outages")
    flagged = with_outage(candidates, outages)
    by_id = Window.partitionBy("event_id")
    first_ok = F.min(F.when(~F.col("in_outage"), F.col("seq"))).over(by_id)
    flagged = flagged.withColumn("_first_ok", first_ok)
    result = (F.when(F.col("_first_ok").isNotNull() & (F.col("seq") > F.col("_first_ok")), F.lit(ingest.DUPLICATE))
              .when(F.col("in_outage"), F.lit(ingest.FAILED))
              .otherwise(F.lit(ingest.SUCCESS)))
    return flagged.withColumn("result", result)


def dedup_release_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with publish outages: a failed publish answers 503 and frees the id."""
    return verdicts_with_outages(spark, data_dir).select("seq", "event_id", "topic", "result", ingest.status_of(F.col("result")).alias("status"))


def outage_losses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per broker outage: requests refused, and how many of their events a later or earlier success saved.

    The first refused request of each lost event goes to the table ``lost_events`` in ``out_dir``, as the log record that ingest
    would have published. A repeated run adds nothing.
    """
    columns = ["seq", "received_at", "topic", "event_id", "event_type", "occurred_at", "payload"]
    rows = verdicts_with_outages(spark, data_dir).filter(F.col("result").isin(ingest.SUCCESS, ingest.FAILED))
    refused_only = [F.when(F.col("result") == ingest.FAILED, F.col(c)).alias(c) if c == "payload" else F.col(c) for c in columns]
    rows = sinks.staged(rows.select("result", *refused_only), "publish-results")
    saved = rows.filter(F.col("result") == ingest.SUCCESS).select("event_id", F.lit(True).alias("saved"))
    refused = rows.filter(F.col("result") == ingest.FAILED).join(saved, "event_id", "left")

    first = F.min(F.struct(*columns)).alias("first")
    lost = refused.filter("saved IS NULL").groupBy("event_id").agg(first).select("first.*")
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "outage-losses"))
    out.add("lost_events", log_ops.route_events(lost), ["key"])

    outages = read_table(spark, data_dir, "publish_outages").select("outage_id", F.col("topic").alias("_topic"), "started_at", "ended_at")
    during = ((F.col("topic") == F.col("_topic")) & (F.col("received_at") >= F.col("started_at"))
              & (F.col("ended_at").isNull() | (F.col("received_at") < F.col("ended_at"))))
    events = refused.drop("payload").join(bounded_broadcast(outages), during).groupBy("outage_id", "event_id").agg(
        F.count(F.lit(1)).alias("refused"), F.max("saved").alias("saved"))
    counts = events.groupBy("outage_id").agg(F.sum("refused").alias("refused"), F.count(F.lit(1)).alias("events"), F.count("saved").alias("recovered"))

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return outages.join(counts, "outage_id", "left").select(
        "outage_id", F.col("_topic").alias("topic"), number("refused").alias("refused"), number("events").alias("events"),
        number("recovered").alias("recovered"), (number("events") - number("recovered")).alias("lost"))


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level keys payloads of each event type hold, with which JSON types and how long values."""
    return ingest.payload_profile(_requests(spark, data_dir))


def replay_dead_letters(spark: SparkSession, data_dir: str, extra: Sequence[Mapping] | DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Re-run dead letters with the registry plus ``extra`` entries.

    A replayed row that now passes every check is a duplicate when its id was
    accepted at ingest or by an earlier replayed row (first wins in seq order),
    else a success. Rows that fail again keep the new result and reason. In
    ``out_dir``, log records of the successes go to the table ``event_log``, by
    topic, and rows that fail again to ``dead_letters``; a repeated replay adds nothing.
    """
    event_types = read_table(spark, data_dir, "event_types")
    if extra is not None and not isinstance(extra, DataFrame):
        top = event_types.select(F.max("entry_id")).scalar()
        extra_df = registry_from_entries(spark, extra, first_entry_id=1)
        extra = extra_df.withColumn("entry_id", F.col("entry_id") + top)
    fixed_registry = registry_table(ingest.with_extra_registry(event_types, extra))
    original = ingest_verdicts(spark, data_dir)
    letters = ingest.dead_letters(original).select("seq", "received_at", "client_ip", "body")
    accepted_ids = (original.filter(F.col("result") == ingest.SUCCESS)
                    .select(F.col("event_id").alias("_acc_id")).distinct())
    replayed = materialize(ingest.IngestChain(fixed_registry, dedup=False).evaluate(letters))
    passed = replayed.filter(F.col("result") == ingest.SUCCESS)
    first_replay = F.min("seq").over(Window.partitionBy("event_id"))
    passed = (passed.join(accepted_ids, passed["event_id"] == accepted_ids["_acc_id"], "left")
              .withColumn("_dup", F.col("_acc_id").isNotNull() | (F.col("seq") > first_replay)))
    tables = sinks.LoadFolder(spark, out_dir or work_dir(spark, "replay"))
    tables.add("event_log", log_ops.route_events(passed.filter(~F.col("_dup")), avro.RAW_EVENT_SCHEMA_ID), ["seq"], partition_by=["topic"])
    tables.add("dead_letters", ingest.dead_letters(replayed), ["seq"])
    passed_out = passed.select(
        "seq",
        F.when(F.col("_dup"), F.lit(ingest.DUPLICATE)).otherwise(F.lit(ingest.SUCCESS)).alias("result"),
        F.when(F.col("_dup"), F.lit("duplicate event_id")).alias("reason"))
    failed_out = replayed.filter(F.col("result") != ingest.SUCCESS).select("seq", "result", "reason")
    out = passed_out.unionByName(failed_out)
    return out.select("seq", "result", ingest.status_of(F.col("result")).alias("status"), "reason")


def id_reuse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events lost because their id was taken: duplicates that differ from the accepted event."""
    return ingest.id_reuse_losses(ingest_verdicts(spark, data_dir))


def end_to_end_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long accepted events take from the client to the server, per hour and type."""
    return ingest.send_latency(ingest_verdicts(spark, data_dir), read_table(spark, data_dir, "client_sends"))


def registry_change_impact(spark: SparkSession, data_dir: str, file: str = "overrides.yaml") -> DataFrame:
    """Whose verdict or topic would change if the registry entries loaded from ``file`` were deployed."""
    entries = read_table(spark, data_dir, "event_types")
    kept = entries.filter(~F.col("loaded_from").eqNullSafe(F.lit(file)))
    before, after = (ingest.verdicts(_requests(spark, data_dir), registry_table(e)) for e in (kept, entries))
    return ingest.verdict_changes(before, after)


SEQ_BUCKET = 10_000


def end_to_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request to count table: accepted raw-topic events, 24-hour dedup, zero-grace minute counts.

    Arrival order (``seq``) stands for log order.
    """
    return counts_in_arrival_order(ingest_verdicts(spark, data_dir))


def counts_in_arrival_order(verdicts: DataFrame) -> DataFrame:
    """The stream job's counts over the raw-topic events that ``verdicts`` accept, in order of ``seq``."""
    accepted = (verdicts.filter((F.col("result") == ingest.SUCCESS) & (F.col("topic") == log_ops.RAW_TOPIC))
                .select("seq", "received_at", "event_id", "event_type", "occurred_at"))
    kept = materialize(dedup_ops.dedup_within(accepted, order=("seq",)).filter("kept").drop("kept"))
    marked = windows.mark_late(kept, 1, order=("seq",), bucket=floor_div(F.col("seq"), SEQ_BUCKET))
    return windows.counted_windows(marked)


def ingest_vs_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts from ingest verdicts (raw topic) against the stream job's counts."""
    from eventide.plans.pipeline import stream_job_counts
    keys = ["event_type", "window_start"]
    left = ingest.minute_counts(ingest_verdicts(spark, data_dir).filter(F.col("topic") == log_ops.RAW_TOPIC)
                                ).withColumnRenamed("event_count", "from_requests")
    right = stream_job_counts(read_table(spark, data_dir, "event_log")).withColumnRenamed("event_count", "from_log")
    both = left.join(right, keys, "full_outer")
    fr = F.coalesce(F.col("from_requests"), F.lit(0)).cast("bigint")
    fl = F.coalesce(F.col("from_log"), F.lit(0)).cast("bigint")
    return both.select(*keys, fr.alias("from_requests"), fl.alias("from_log"), (fl - fr).alias("diff"))
