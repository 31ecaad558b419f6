"""Loads into tables that can be repeated, on small inputs made up for the tests."""

from __future__ import annotations

import json

import pytest

from eventide.plans import archive_jobs, ingest_jobs, load_jobs
from eventide.schemas import TABLES
from eventide.session import work_dir
from eventide.sources.registry import registry_from_entries
from eventide.sources.tables import table_path
from tests.helpers import frame, ts

START = 1_700_000_000_000
LONG_ID = "x" * 256


def body(event_id, kind, at=START) -> str:
    return json.dumps({"event_id": event_id, "event_type": kind, "occurred_at": at, "payload": {}})


@pytest.fixture(scope="module")
def landed(spark) -> str:
    """Nine requests: five accepted, one of them on another topic, one too long and one archived before."""
    folder = work_dir(spark, "test-landed")
    bodies = [(1, body("a", "click")), (2, body("a", "click")), (3, body("b", "click")), (4, body("c", "other")), (5, body(LONG_ID, "click")),
              (6, body("d", "nothing")), (7, "no json"), (8, body("old", "click", START + 60_000)), (8, body("old", "click", START + 60_000))]
    tables = {
        "requests": frame(spark, "requests", [{"seq": k, "received_at": ts(START * 1000 + k), "client_ip": "10.0.0.1", "body": b} for k, b in bodies]),
        "event_types": registry_from_entries(spark, [{"name": "click", "topic": "events.raw"}, {"name": "other", "topic": "events.other"}]),
        "raw_events": frame(spark, "raw_events", [{"event_id": "old", "event_type": "click", "occurred_at": 1, "payload": "{}", "created_at": ts(1)}]),
        "enriched_counts": frame(spark, "enriched_counts", [
            {"event_type": "click", "window_start": START // 60_000 * 60_000, "event_count": 99, "updated_at": ts(1)}]),
    }
    for name, rows in tables.items():
        rows.write.parquet(table_path(folder, name))
    return folder


def test_landed_requests_reach_every_table_once(spark, landed):
    out = work_dir(spark, "test-out")
    balance = [tuple(r) for r in load_jobs.load_landed_requests(spark, landed, out).collect()]
    assert sorted(balance, key=str) == sorted([
        ("click", 5, 4, 1, 0, 2, 4), ("other", 1, 1, 0, 0, 0, 0), ("nothing", 1, 0, 0, 1, 0, 0), (None, 1, 0, 0, 1, 0, 0)], key=str)

    def written():
        def read(name):
            return spark.read.parquet(f"{out}/{name}")
        return {
            "log": sorted((r.seq, r.topic) for r in read("event_log").collect()),
            "letters": sorted((r.seq, r.result) for r in read("dead_letters").collect()),
            "archive": sorted(r.event_id for r in read("raw_events").collect()),
            "apart": [r.seq for r in read("quarantined_events").collect()],
            "counts": sorted((r.event_type, r.window_start, r.event_count) for r in read("enriched_counts").collect()),
        }

    minute = START // 60_000 * 60_000
    first = written()
    assert first == {
        "log": [(1, "events.raw"), (3, "events.raw"), (4, "events.other"), (5, "events.raw"), (8, "events.raw")],
        "letters": [(6, "unregistered_type"), (7, "invalid_payload")],
        "archive": ["a", "b"], "apart": [5],
        "counts": [("click", minute, 3), ("click", minute + 60_000, 1)],
    }
    again = load_jobs.load_landed_requests(spark, landed, out).collect()
    assert all(r.archived == 0 for r in again) and written() == first


def test_rejected_and_accepted_requests_are_written_once(spark, landed):
    out = work_dir(spark, "test-out")
    for _ in range(2):
        letters = ingest_jobs.dead_letters(spark, landed, out).collect()
        records = ingest_jobs.publish_accepted_events(spark, landed, out).collect()
    assert {r.seq: r.body for r in letters} == {6: body("d", "nothing"), 7: "no json"} and len(letters) == 2
    assert sorted((r.seq, bytes(r.key)) for r in records) == [(1, b"a"), (3, b"b"), (4, b"c"), (5, LONG_ID.encode()), (8, b"old")]


def test_records_too_long_for_the_archive_are_kept_apart(spark, landed):
    records = ingest_jobs.publish_accepted_events(spark, landed).collect()
    log = [{"topic": r.topic, "partition": 0, "offset": r.seq, "log_time": ts(r.seq), "key": r.key, "value": r.value} for r in records]
    folder, out = work_dir(spark, "test-log"), work_dir(spark, "test-out")
    frame(spark, "event_log", log).write.parquet(table_path(folder, "event_log"))
    spark.read.schema(TABLES["raw_events"]).parquet(table_path(landed, "raw_events")).write.parquet(table_path(folder, "raw_events"))
    for _ in range(2):
        assert sorted(r.event_id for r in archive_jobs.archive_raw_events(spark, folder, out).collect()) == ["a", "b", "old"]
    assert [r.offset for r in spark.read.parquet(f"{out}/quarantined_records").collect()] == [5]
