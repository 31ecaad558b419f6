"""Framed Avro records: the documented example, a round trip, and broken values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.operators import log as log_ops
from tests.helpers import frame, ts


def test_example_bytes(spark):
    df = spark.createDataFrame([("a", "b", 1, "{}")], "event_id string, event_type string, occurred_at long, payload string")
    value = log_ops.encode_log(df).first()["value"]
    assert bytes(value).hex() == "00000000010261026202047b7d"


def test_round_trip_of_odd_values(spark):
    rnd = random.Random(7)
    longs = [0, 1, -1, 63, -64, 64, 2**31, -(2**31), 2**63 - 1, -(2**63)] + [rnd.randint(-2**63, 2**63 - 1) for _ in range(40)]
    texts = ["", "é", "東京", "x" * 300, '{"a": "\\u00e9"}', "line\nbreak"]
    rows = [(f"id-{i}", texts[i % len(texts)], v, texts[(i + 1) % len(texts)]) for i, v in enumerate(longs)]
    df = spark.createDataFrame(rows, "event_id string, event_type string, occurred_at long, payload string")
    encoded = log_ops.encode_log(df).select(
        F.lit("events.raw").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("log_time"), "key", "value", F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))
    decoded = log_ops.decode_log(encoded)
    got = sorted((r.event_id, r.event_type, r.occurred_at, r.payload, r.status) for r in decoded.collect())
    assert got == sorted((a, b, c, d, "ok") for a, b, c, d in rows)


def test_broken_values_get_a_reason(spark):
    good = bytes.fromhex("00000000010261026202047b7d")
    values = {
        "tombstone": None,
        "bad_magic": b"\x01" + good[1:],
        "short": b"\x00\x00",
        "unknown_schema": b"\x00\x00\x00\x00\x02" + good[5:],
        "truncated": good[:-1],
        "trailing": good + b"\x00",
        "bad_utf8": bytes.fromhex("0000000001") + b"\x02\xff\x02b\x02\x04{}",
        "ok": good,
    }
    rows = [{"topic": "events.raw", "partition": 0, "offset": i, "log_time": ts(0), "key": b"k", "value": v}
            for i, v in enumerate(values.values())]
    out = {r.offset: (r.status, r.schema_id) for r in log_ops.decode_log(frame(spark, "event_log", rows)).collect()}
    statuses = [out[i][0] for i in range(len(values))]
    assert statuses == ["tombstone", "bad_magic", "bad_magic", "unknown_schema", "malformed", "malformed",
                        "malformed", "ok"]
    assert out[2][1] is None and out[3][1] == 2


def test_count_records_keep_the_window(spark):
    counts = spark.createDataFrame([("t", 60000, 3)], "event_type string, window_start long, event_count long")
    value = bytes(log_ops.count_records(counts).first()["value"])
    assert value[:5] == bytes.fromhex("0000000002")
    assert avro.decode_avro_body(value, ["string", "long", "long"]) == ["t", 60000, 3]


def test_records_of_several_schemas_are_read_as_one(spark):
    names = ["event_id", "event_type", "occurred_at", "payload", "window_start", "event_count"]
    one = spark.range(1)
    frames = {
        "event": (avro.encode_raw_event(F.lit("a"), F.lit("t"), F.lit(5), F.lit("[]")), ("ok", "a", "t", 5, "[]", None, None)),
        "count": (avro.encode_count(F.lit("t"), F.lit(60_000), F.lit(3)), ("ok", None, "t", None, None, 60_000, 3)),
        "old event": (avro.frame(3, ("string", F.lit("t")), ("string", F.lit("web")), ("string", F.lit("a")), ("long", F.lit(-5))), ("ok", "a", "t", -5, "{}", None, None)),
        "unknown": (avro.frame(9, ("long", F.lit(1))), ("unknown_schema", *[None] * 6)),
        "other body": (avro.frame(2, ("string", F.lit("t"))), ("malformed", *[None] * 6)),
        "tombstone": (F.lit(None).cast("binary"), ("tombstone", *[None] * 6)),
        "short": (F.unhex(F.lit("0000")), ("bad_magic", *[None] * 6)),
    }
    for value, want in frames.values():
        found = log_ops.decode_by_schema(one.select(value.alias("value"))).select("status", *names).first()
        assert tuple(found) == want
    further = {**log_ops.SCHEMAS, 9: avro.WriterSchema([("event_count", "long")], {"event_type": "none"})}
    found = log_ops.decode_by_schema(one.select(frames["unknown"][0].alias("value")), further).select("status", *names).first()
    assert tuple(found) == ("ok", None, "none", None, None, None, 1)
