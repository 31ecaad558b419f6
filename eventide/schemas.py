"""Fixed schemas of the landed tables and of the records the jobs produce.

Reading with a declared schema means a file with a drifted schema fails fast
instead of silently changing a job's types, and no schema inference pass is
needed over large folders.
"""

from pyspark.sql import types as T

RULE = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("max_length", T.IntegerType()),
])
RULES = T.ArrayType(RULE)

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
HEADERS = T.ArrayType(HEADER)

TABLES: dict[str, T.StructType] = {
    "requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "client_sends": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
    ]),
    "event_log": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", HEADERS),
    ]),
    "raw_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "enriched_counts": T.StructType([
        T.StructField("event_type", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "event_types": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload_validation", RULES),
        T.StructField("custom_processor", T.StringType()),
        T.StructField("loaded_from", T.StringType()),
    ]),
    "publish_outages": T.StructType([
        T.StructField("outage_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("cause", T.StringType()),
    ]),
    "access_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("entry_point", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("bytes_in", T.LongType()),
        T.StructField("bytes_out", T.LongType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    "metric_samples": T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "spans": T.StructType([
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("span_name", T.StringType()),
        T.StructField("span_kind", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
    ]),
    "resource_samples": T.StructType([
        T.StructField("sample_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

RAW_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("occurred_at", T.LongType()),
    T.StructField("payload", T.StringType()),
])
