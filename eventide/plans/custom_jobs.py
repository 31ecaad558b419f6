"""Extension points in use: a custom payload processor, custom ingest rules,
a custom stream step and a custom keyed stateful step.

Each job registers its extension the way a user would and runs it over the
landed tables, so the extension's work grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timeutil import DAY_MS
from eventide.operators import dedup as dedup_ops
from eventide.operators import ingest
from eventide.operators import log as log_ops
from eventide.plans.pipeline import Pipeline, Step, default_steps
from eventide.sources.registry import registry_table
from eventide.sources.tables import read_table

GEO_PROCESSOR = "geoEnrichment"


def geo_enrichment(payload: Column) -> Column:
    """Tag an object payload with the coarse region of its ``locale`` (or 'unknown').

    A payload that is not a JSON object is rejected. The tag is appended before
    the closing brace, so every other byte stays as written.
    """
    text = F.trim(payload)
    is_object = text.startswith("{") & text.endswith("}")
    locale = F.get_json_object(payload, "$.locale")
    region = F.coalesce(F.upper(F.substring_index(locale, "-", -1)), F.lit("unknown"))
    body = F.regexp_replace(text, r"\}$", "")
    empty = F.trim(F.regexp_replace(body, r"^\{", "")) == ""
    joined = F.concat(body, F.when(empty, F.lit("")).otherwise(F.lit(",")), F.lit('"geo_region":"'), region,
                      F.lit('"}'))
    return F.struct(F.when(is_object, joined).otherwise(payload).alias("payload"),
                    F.when(~is_object, F.lit("geoEnrichment: payload is not a JSON object")).alias("error"))


def custom_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with ``geoEnrichment`` registered; rows of the types that name it."""
    reg = registry_table(read_table(spark, data_dir, "event_types"))
    chain = ingest.IngestChain(reg).register_processor(GEO_PROCESSOR, geo_enrichment)
    v = chain.evaluate(read_table(spark, data_dir, "requests"))
    return v.filter(F.col("processor") == GEO_PROCESSOR).select(
        "seq", "event_type", "processor", "payload", "result", "status", "reason", "published")


MAX_FUTURE_MS = DAY_MS


def future_time_rule(max_future_ms: int = MAX_FUTURE_MS) -> ingest.Rule:
    """Fail events stamped more than ``max_future_ms`` after they were received."""
    def apply(df: DataFrame) -> DataFrame:
        ahead = F.col("occurred_at") > F.unix_millis(F.col("received_at")) + max_future_ms
        return ingest.decide(df, "future_time", ahead, ingest.INVALID,
                             "occurred_at is too far in the future")
    return ingest.Rule("future_time", 35, apply)


def load_test_halt_rule(client: str = "10.40.3.17") -> ingest.Rule:
    """Halt (accept without publishing) events sent by the load-test client."""
    def apply(df: DataFrame) -> DataFrame:
        return ingest.decide(df, "load_test", F.col("client_ip") == client, None, "load test traffic", halt=True)
    return ingest.Rule("load_test", 45, apply)


def trim_type_rule() -> ingest.Rule:
    """Change a field for later rules: trim the event type before the registry lookup."""
    def apply(df: DataFrame) -> DataFrame:
        return df.withColumn("event_type", F.when(F.col("_open"), F.trim("event_type")).otherwise(F.col("event_type")))
    return ingest.Rule("trim_type", 15, apply)


def custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with three user rules: trim the type (15), reject future times (35), halt load tests (45)."""
    reg = registry_table(read_table(spark, data_dir, "event_types"))
    chain = ingest.IngestChain(reg)
    for rule in (future_time_rule(), load_test_halt_rule(), trim_type_rule()):
        chain.register_rule(rule)
    v = chain.evaluate(read_table(spark, data_dir, "requests"))
    return v.select(*ingest.VERDICT_COLUMNS, "rule_id", "halted", "published")


def normalize_type_step(df: DataFrame, config: Mapping) -> DataFrame:
    """Stream step: trim and/or lower-case event types, per its configuration."""
    t = F.col("event_type")
    if config.get("trim", True):
        t = F.trim(t)
    if config.get("lowercase", False):
        t = F.lower(t)
    return df.withColumn("event_type", t)


def custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job with a registered ``normalizeType`` step before the dedup."""
    steps = default_steps().register("normalizeType", normalize_type_step)
    pipeline = Pipeline([Step("normalizeType", {"trim": True, "lowercase": True}), Step("dedup")],
                        "eventType", 1, steps)
    events = log_ops.project_events(read_table(spark, data_dir, "event_log"))
    return pipeline.counts(events)


def payload_change_step():
    """Keyed stateful transformer: emit a record only when its id's payload changed."""
    def step(state, row):
        digest = row["payload"]
        if state == digest:
            return state, None
        return digest, {k: row[k] for k in ("partition", "offset", "event_id", "event_type", "occurred_at")}
    return step


CHANGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("event_id", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("occurred_at", T.LongType()),
])


def custom_stateful_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload differs from the previous record of the same id, in log order."""
    events = log_ops.project_events(read_table(spark, data_dir, "event_log")).select(
        "partition", "offset", "log_time", "event_id", "event_type", "occurred_at",
        F.sha2(F.col("payload"), 256).alias("payload"))
    return dedup_ops.stateful_step(events, "event_id", payload_change_step(), CHANGE_SCHEMA)
