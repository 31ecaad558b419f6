"""The keyed event log: framing, decoding, projection, trace context, compaction
and time retention.

The log is Kafka-shaped: ``topic, partition, offset, log_time, key, value,
headers``. Log order is ``(log_time, partition, offset)``. Framing, headers,
compaction and retention are column expressions and keyed aggregates; only the
Avro body of a value is read by a small Arrow-batched helper (see
:mod:`eventide.functions.avro`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import avro

RAW_TOPIC = "events.raw"
COUNTS_TOPIC = "events.enriched"
LOG_ORDER = ("log_time", "partition", "offset")
RAW_FIELDS = [("event_id", "string"), ("event_type", "string"), ("occurred_at", "long"), ("payload", "string")]

DECODE_COLUMNS = ["topic", "partition", "offset", "schema_id", "status", "event_id", "event_type", "occurred_at",
                  "payload"]


def decoded_log(event_log: DataFrame, schema_id: int = avro.RAW_EVENT_SCHEMA_ID) -> DataFrame:
    """The log with ``schema_id``, ``status`` and the four event columns added.

    status is 'tombstone' (null value), 'bad_magic' (first byte not 0x00 or
    shorter than 5 bytes), 'unknown_schema', 'malformed' (not exactly one Avro
    body with valid UTF-8) or 'ok'. Event columns are set only when ok.
    """
    v = F.col("value")
    df = event_log.withColumn("schema_id", avro.schema_id_of(v))
    header_ok = v.isNotNull() & avro.magic_ok(v) & (F.col("schema_id") == schema_id)
    df = avro.decode_body(df, "value", RAW_FIELDS, ok="_body_ok", when=header_ok)
    status = (F.when(v.isNull(), F.lit("tombstone"))
              .when(~avro.magic_ok(v), F.lit("bad_magic"))
              .when(F.col("schema_id") != schema_id, F.lit("unknown_schema"))
              .when(~F.col("_body_ok"), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    df = df.withColumn("status", status)
    ok = F.col("status") == "ok"
    return df.withColumns({name: F.when(ok, F.col(name)) for name, _ in RAW_FIELDS}).drop("_body_ok")


OLD_EVENT_SCHEMA_ID = 3
READER_FIELDS = {"event_id": "string", "event_type": "string", "occurred_at": "long", "payload": "string",
                 "window_start": "long", "event_count": "long"}
SCHEMAS = {
    avro.RAW_EVENT_SCHEMA_ID: avro.WriterSchema(RAW_FIELDS),
    avro.COUNT_SCHEMA_ID: avro.WriterSchema([("event_type", "string"), ("window_start", "long"), ("event_count", "long")]),
    # events as they were before they had a payload
    OLD_EVENT_SCHEMA_ID: avro.WriterSchema([("event_type", "string"), ("source", "string"), ("event_id", "string"), ("occurred_at", "long")], {"payload": "{}"}),
}


def decode_by_schema(event_log: DataFrame, schemas: Mapping[int, avro.WriterSchema] = SCHEMAS,
                     reader: Mapping[str, str] = READER_FIELDS) -> DataFrame:
    """Decode records written under several schemas, each by the one that its frame names.

    Adds schema_id, status (as :func:`decoded_log` has it) and the ``reader`` fields, null where the schema has neither the
    field nor a default for it, or the status isn't 'ok'. Pass further schemas by their ids.
    """
    v = F.col("value")
    df = event_log.withColumn("schema_id", avro.schema_id_of(v))
    known = avro.magic_ok(v) & F.col("schema_id").isin(list(schemas))
    df = df.withColumn("_body", avro.resolved_body(schemas, list(reader.items()))(F.col("schema_id"), F.when(known, v)))
    status = (F.when(v.isNull(), F.lit("tombstone")).when(~avro.magic_ok(v), F.lit("bad_magic"))
              .when(~known, F.lit("unknown_schema")).when(~F.col("_body.ok"), F.lit("malformed")).otherwise(F.lit("ok")))
    return df.withColumns({"status": status, **{name: F.col(f"_body.{name}") for name in reader}}).drop("_body")


def decode_log(event_log: DataFrame) -> DataFrame:
    return decoded_log(event_log).select(*DECODE_COLUMNS)


def project_events(event_log: DataFrame, topic: str | None = RAW_TOPIC) -> DataFrame:
    """Decoded records of ``topic`` mapped to events with defaults.

    Tombstones and undecodable records give no row. Null strings become '' and a
    null time becomes 0; nothing is trimmed or case-folded.
    """
    df = decoded_log(event_log if topic is None else event_log.filter(F.col("topic") == topic))
    return df.filter(F.col("status") == "ok").select(
        "partition", "offset", "log_time",
        F.coalesce("event_id", F.lit("")).alias("event_id"),
        F.coalesce("event_type", F.lit("")).alias("event_type"),
        F.coalesce("occurred_at", F.lit(0).cast("bigint")).alias("occurred_at"),
        F.coalesce("payload", F.lit("")).alias("payload"),
    )


def filter_by_type(events: DataFrame, allowed: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose event_type is exactly one of ``allowed``; empty keeps all."""
    names = sorted(set(allowed or []))
    if not names:
        return events
    return events.filter(F.col("event_type").isin(names))


def encode_log(events: DataFrame, topic: str = RAW_TOPIC, schema_id: int = avro.RAW_EVENT_SCHEMA_ID) -> DataFrame:
    """Events as wire records: key = UTF-8 event id, value = framed Avro."""
    return events.select(
        "event_id",
        F.lit(topic).alias("topic"),
        F.encode(F.col("event_id"), "UTF-8").alias("key"),
        avro.encode_raw_event(F.col("event_id"), F.col("event_type"), F.col("occurred_at"), F.col("payload"),
                              schema_id).alias("value"),
    )


def route_events(accepted: DataFrame, schema_id: int = avro.RAW_EVENT_SCHEMA_ID) -> DataFrame:
    """Log records for accepted events, each on its own registry topic."""
    return accepted.select(
        "seq", "topic",
        F.encode(F.col("event_id"), "UTF-8").alias("key"),
        avro.encode_raw_event(F.col("event_id"), F.col("event_type"), F.col("occurred_at"), F.col("payload"),
                              schema_id).alias("value"),
    )


def count_records(counts: DataFrame, schema_id: int = avro.COUNT_SCHEMA_ID, topic: str = COUNTS_TOPIC,
                  group_col: str = "event_type") -> DataFrame:
    """Window counts as framed records keyed by the group key; the window start is kept."""
    return counts.select(
        group_col, "window_start", "event_count",
        F.lit(topic).alias("topic"),
        F.encode(F.col(group_col), "UTF-8").alias("key"),
        avro.encode_count(F.col(group_col), F.col("window_start"), F.col("event_count"), schema_id).alias("value"),
    )


def header_value(headers: Column, name: str) -> Column:
    """UTF-8 text of the first header named exactly ``name``, or ''."""
    first = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(1))
    return F.coalesce(F.make_valid_utf8(first["value"].cast("string")), F.lit(""))


_TRACEPARENT = r"^00-([0-9a-f]{32})-([0-9a-f]{16})-([0-9a-fA-F]{2})\z"


def trace_headers(event_log: DataFrame) -> DataFrame:
    """W3C trace context of each record; ids are null unless traceparent is valid."""
    df = event_log.select(
        "topic", "partition", "offset",
        header_value(F.col("headers"), "traceparent").alias("traceparent"),
        header_value(F.col("headers"), "tracestate").alias("tracestate"),
        header_value(F.col("headers"), "baggage").alias("baggage"),
    )
    tp = F.col("traceparent")
    trace_id = F.regexp_extract(tp, _TRACEPARENT, 1)
    parent_id = F.regexp_extract(tp, _TRACEPARENT, 2)
    flags = F.regexp_extract(tp, _TRACEPARENT, 3)
    valid = tp.rlike(_TRACEPARENT) & (trace_id != "0" * 32) & (parent_id != "0" * 16)
    return df.select(
        "topic", "partition", "offset", "traceparent",
        F.when(valid, trace_id).alias("trace_id"),
        F.when(valid, parent_id).alias("parent_id"),
        F.when(valid, F.conv(flags, 16, 10).cast("int").bitwiseAND(1) == 1).alias("sampled"),
        "tracestate", "baggage",
    )


def compact_log(event_log: DataFrame) -> DataFrame:
    """Latest record per (topic, partition, key); tombstoned keys disappear.

    ``max_by`` is a partial aggregate, so a hot key is reduced map-side.
    """
    latest = F.max_by(F.struct("offset", "log_time", "value", "headers"), F.col("offset"))
    return (event_log.filter(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key").agg(latest.alias("r"))
            .filter(F.col("r.value").isNotNull())
            .select("topic", "partition", "key", "r.offset", "r.log_time", "r.value", "r.headers"))


RETENTION_MS = 604_800_000


def retention_cutoff(event_log: DataFrame, now=None, retention_ms: int = RETENTION_MS) -> Column:
    """``now - retention`` as a timestamp column; ``now`` defaults to the latest log_time.

    The default is a scalar subquery, evaluated once by Spark, not on the driver.
    """
    if now is None:
        now_col = event_log.select(F.max("log_time")).scalar()
    elif isinstance(now, Column):
        now_col = now
    else:
        now_col = F.lit(now).cast("timestamp")
    return F.timestamp_micros(F.unix_micros(now_col) - F.lit(retention_ms * 1000))


def log_retention(event_log: DataFrame, now=None, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Records kept by time retention: log_time >= now - retention (tombstones alike)."""
    cutoff = retention_cutoff(event_log, now, retention_ms)
    return event_log.filter(F.col("log_time") >= cutoff)
