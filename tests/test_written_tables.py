"""Tables that jobs write beside their result hold each row once after two runs. The rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.plans import archive_jobs, ingest_jobs, log_jobs, metric_jobs
from eventide.session import work_dir
from eventide.sources.registry import registry_from_entries
from eventide.sources.tables import table_path
from tests.helpers import frame, ts


def test_replayed_letters_are_published_or_kept(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-out")
    def body(event_id, kind):
        return json.dumps({"event_id": event_id, "event_type": kind, "occurred_at": 1, "payload": {}})

    bodies = [body("a", "click"), body("a", "new"), body("b", "new"), body("b", "new"), body("c", "never"), "no json"]
    frame(spark, "requests", [{"seq": k, "received_at": ts(k), "client_ip": "10.0.0.1", "body": b} for k, b in enumerate(bodies)]).write.parquet(table_path(folder, "requests"))
    registry_from_entries(spark, [{"name": "click", "topic": "events.raw"}]).write.parquet(table_path(folder, "event_types"))
    for _ in range(2):
        found = ingest_jobs.replay_dead_letters(spark, folder, [{"name": "new", "topic": "events.raw"}], out)
        assert {r.seq: r.status for r in found.collect()} == {1: 200, 2: 202, 3: 200, 4: 422, 5: 422}
    assert [r.seq for r in spark.read.parquet(f"{out}/event_log").collect()] == [2]
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/dead_letters").collect()) == [4, 5]


def test_violating_records_are_set_apart(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-out")
    ids = ["a", "b", "b", "old", "x" * 256]
    value = avro.encode_raw_event(F.col("id"), F.lit("t"), F.lit(1), F.lit("{}"))
    values = [r.v for r in spark.createDataFrame([(k, i) for k, i in enumerate(ids)], "k int, id string").orderBy("k").select(value.alias("v")).collect()]
    frame(spark, "event_log", [{"topic": "events.raw", "partition": 0, "offset": k, "log_time": ts(k), "value": bytes(v)} for k, v in enumerate(values)]).write.parquet(table_path(folder, "event_log"))
    frame(spark, "raw_events", [{"event_id": "old", "event_type": "t", "occurred_at": 1, "payload": "{}", "created_at": ts(1)}]).write.parquet(table_path(folder, "raw_events"))
    for _ in range(2):
        found = archive_jobs.check_constraints(spark, folder, out)
        assert sorted((r.offset, r.violation) for r in found.collect()) == [
            (1, "duplicate_event_id"), (2, "duplicate_event_id"), (3, "duplicate_event_id"), (4, "event_id_too_long")]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/violating_records").collect()) == [1, 2, 3, 4]


def test_all_spans_of_kept_traces_are_stored(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-out")
    spans = [{"trace_id": t, "span_id": f"{t}{k}", "service_name": "s", "span_name": "n", "span_kind": "SERVER", "start_time": ts(k), "duration_ms": 1.0, "status_code": "ERROR" if t == "bad" and k else "OK"}
             for t in ("bad", "good") for k in range(3)]
    frame(spark, "spans", [*spans, spans[0]]).write.parquet(table_path(folder, "spans"))
    for _ in range(2):
        kept = metric_jobs.tail_sample(spark, folder, fraction=0.0, out_dir=out)
        assert [r.trace_id for r in kept.collect()] == ["bad"]
    assert sorted(r.span_id for r in spark.read.parquet(f"{out}/sampled_spans").collect()) == ["bad0", "bad1", "bad2"]


def test_ingest_publishes_and_keeps_dead_letters(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-out")

    def body(event_id, kind):
        return json.dumps({"event_id": event_id, "event_type": kind, "occurred_at": 1, "payload": {}})

    bodies = [body("a", "click"), body("a", "click"), body("b", "never"), "no json"]
    frame(spark, "requests", [{"seq": k, "received_at": ts(k), "client_ip": "10.0.0.1", "body": b} for k, b in enumerate(bodies)]).write.parquet(table_path(folder, "requests"))
    registry_from_entries(spark, [{"name": "click", "topic": "events.raw"}, {"name": "", "topic": "x"}]).write.parquet(table_path(folder, "event_types"))
    for _ in range(2):
        found = ingest_jobs.ingest_requests(spark, folder, out)
        assert {r.seq: r.result for r in found.collect()} == {0: "success", 1: "duplicate", 2: "unregistered_type", 3: "invalid_payload"}
        assert [r.name for r in ingest_jobs.registry(spark, folder, out).collect()] == ["click"]
    assert [(r.seq, r.topic) for r in spark.read.parquet(f"{out}/event_log").collect()] == [(0, "events.raw")]
    assert sorted((r.seq, r.body) for r in spark.read.parquet(f"{out}/dead_letters").collect()) == [(2, bodies[2]), (3, bodies[3])]
    assert [(r.entry_id, r.reason) for r in spark.read.parquet(f"{out}/ignored_entries").collect()] == [(2, "empty name")]


def test_replayed_counts_reach_the_count_table(spark, odd_dir):
    out, topic = work_dir(spark, "test-counts"), work_dir(spark, "test-topic")
    replayed = {(r.event_type, r.window_start): r.event_count for r in archive_jobs.replay_archive_to_log(spark, odd_dir, out_dir=out).collect()}
    table = {(r.event_type, r.window_start): r.event_count for r in archive_jobs.count_table(spark, odd_dir, out).read().collect()}
    landed = {(r.event_type, r.window_start): r.event_count for r in spark.read.parquet(table_path(odd_dir, "enriched_counts")).collect()}
    assert replayed and table == landed | replayed
    sent = [log_jobs.publish_counts(spark, odd_dir, out_dir=topic).count() for _ in range(2)]
    assert sent == [spark.read.parquet(f"{topic}/event_log").count()] * 2
