"""Reports on outages, payloads, page views and the archive's backlog, and the erasure of users, on rows made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.operators import archive as arch
from eventide.operators import ingest
from eventide.plans import erasure_jobs, ingest_jobs
from eventide.session import work_dir
from eventide.sources.registry import registry_from_entries
from eventide.sources.tables import read_table, table_path
from tests.helpers import frame, ts

MINUTE = 60_000_000
DAY_MS = 86_400_000


def log_rows(spark, events, headers=None):
    """Log records of (event_id, log time, payload)."""
    rows = spark.createDataFrame([(k, i, p) for k, (i, _, p) in enumerate(events)], "k int, id string, p string")
    value = avro.encode_raw_event(F.col("id"), F.lit("t"), F.lit(1), F.col("p"))
    values = [bytes(r.v) for r in rows.orderBy("k").select(value.alias("v")).collect()]
    return frame(spark, "event_log", [{"topic": "events.raw", "partition": 0, "offset": k, "log_time": ts(t), "value": v, "headers": (headers or {}).get(k)}
                                      for k, ((_, t, _), v) in enumerate(zip(events, values, strict=True))])


@pytest.mark.parametrize("seed", [1, 2])
def test_backlog_equals_a_count_of_every_minute(spark, seed):
    pick = random.Random(seed)
    span = 3 * 24 * 60 * MINUTE
    logged = [(f"e{pick.randrange(60)}", pick.randrange(span)) for _ in range(90)] + [("", 5), ("x" * 256, 6)]
    stored = [(f"e{pick.randrange(80)}", pick.choice([pick.randrange(span), MINUTE * pick.randrange(4000)])) for _ in range(60)]
    first = {i: min(t for j, t in logged if j == i) for i, _ in logged if len(i) <= 255}
    done = {i: min(t for j, t in stored if j == i) for i, _ in stored}
    waits = [(t, done.get(i)) for i, t in first.items() if i not in done or done[i] > t]
    wanted = {}
    for minute in {t // MINUTE for pair in waits for t in pair if t is not None}:
        end = (minute + 1) * MINUTE
        left = [a for a, b in waits if a < end and (b is None or b >= end)]
        wanted[ts(minute * MINUTE)] = (sum(a // MINUTE == minute for a, _ in waits), sum(b is not None and b // MINUTE == minute for _, b in waits),
                                       len(left), ts(min(left)) if left else None)
    archive = frame(spark, "raw_events", [{"event_id": i, "created_at": ts(t)} for i, t in stored])
    found = arch.archive_backlog(log_rows(spark, [(i, t, "{}") for i, t in logged]), archive).collect()
    assert {r.minute: tuple(r)[1:] for r in found} == wanted
    assert len(found) == len(wanted)


def test_page_views_per_day(spark):
    def view(event_id, payload, day=0, kind="page_view", at=1):
        return {"event_id": event_id, "event_type": kind, "occurred_at": day * DAY_MS, "payload": payload, "created_at": ts(at)}

    rows = [view("a", '{"url": "/p?x#y", "user_id": "u1"}'), view("b", '{"url": "/p#y?x", "user_id": "u1"}'), view("c", '{"url": "\\u002fp", "user_id": 7}'),
            view("d", '{"url": "/p/", "user_id": ""}'), view("e", '{"url": "", "user_id": "u1"}'), view("f", '{"url": 3, "user_id": "u1"}'),
            view("g", '{"url": "/p", "url": "/p"}'), view("h", "no json"), view("i", '{"url": "/p"}', kind="Page_View"),
            view("j", '{"url": "/p"}', day=-1), view("a", '{"url": "/later"}', at=2), view("k", '{"url": "/q"}')]
    found = arch.daily_page_views(frame(spark, "raw_events", rows))
    assert {(r.day, r.page): (r.views, r.users) for r in found.collect()} == {
        (0, "/p"): (3, 1), (0, "/p/"): (1, 1), (0, ""): (1, 1), (0, None): (3, None), (-1, "/p"): (1, 0), (0, "/q"): (1, 0)}


def test_payload_profile(spark):
    payloads = [{"a": "é", "b": 1}, {"a": "xyz", "b": None}, {"a": [1, 2], "b": False}, {}, '{"a": {"c": 1}}', '{"a": 1, "a": 2}', "text", 5]
    rows = [{"seq": k, "received_at": ts(1), "body": json.dumps({"event_id": "i", "event_type": "t", "payload": p}, ensure_ascii=False)} for k, p in enumerate(payloads)]
    rows += [rows[0], {"seq": 99, "received_at": ts(1), "body": json.dumps({"event_id": "", "event_type": "t", "payload": {"z": 1}})}]
    found = ingest.payload_profile(frame(spark, "requests", rows)).collect()
    assert {(r.event_type, r.field, r.json_type): (r.payloads, r.max_bytes) for r in found} == {
        ("t", "a", "string"): (2, 3), ("t", "a", "array"): (1, 6), ("t", "a", "object"): (1, 8), ("t", "b", "number"): (1, 1),
        ("t", "b", "null"): (1, 4), ("t", "b", "boolean"): (1, 5), ("t", None, None): (3, None)}
    assert all(r.share == r.payloads / 8 for r in found)


def test_events_lost_in_outages(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-out")

    def request(seq, event_id, at, kind="t"):
        return {"seq": seq, "received_at": ts(at), "client_ip": "10.0.0.1", "body": json.dumps({"event_id": event_id, "event_type": kind, "occurred_at": 1, "payload": {"n": seq}})}

    rows = [request(1, "saved", 10), request(2, "lost", 12), request(3, "lost", 19), request(4, "saved", 20), request(5, "saved", 41),
            request(6, "other", 12, "o"), request(7, "late", 50), request(8, "both", 15), request(2, "lost", 12)]
    frame(spark, "requests", rows).write.parquet(table_path(folder, "requests"))
    registry_from_entries(spark, [{"name": "t", "topic": "events.raw"}, {"name": "o", "topic": "events.search"}]).write.parquet(table_path(folder, "event_types"))
    outages = [(1, "events.raw", 10, 20), (2, "events.raw", 14, 18), (3, "events.raw", 45, None), (4, "events.errors", 0, 99)]
    frame(spark, "publish_outages", [{"outage_id": i, "topic": t, "started_at": ts(a), "ended_at": b and ts(b), "cause": "c"} for i, t, a, b in outages]).write.parquet(table_path(folder, "publish_outages"))
    for _ in range(2):
        found = ingest_jobs.outage_losses(spark, folder, out).collect()
        assert {r.outage_id: tuple(r)[2:] for r in found} == {1: (4, 3, 1, 2), 2: (1, 1, 0, 1), 3: (1, 1, 0, 1), 4: (0, 0, 0, 0)}
    lost = spark.read.parquet(f"{out}/lost_events").collect()
    assert sorted((r.seq, bytes(r.key)) for r in lost) == [(2, b"lost"), (7, b"late"), (8, b"both")]
    results = {r.seq: (r.result, r.status) for r in ingest_jobs.dedup_release_failed(spark, folder).collect()}
    assert results == {1: ("ingest_failed", 503), 2: ("ingest_failed", 503), 3: ("ingest_failed", 503), 4: ("success", 202), 5: ("duplicate", 200),
                       6: ("success", 202), 7: ("ingest_failed", 503), 8: ("ingest_failed", 503)}


def test_erased_users_are_gone_from_every_store(spark):
    folder, out, again = (work_dir(spark, f"test-{k}") for k in ("landed", "erased", "again"))

    def body(payload):
        return json.dumps({"event_id": "", "payload": payload})

    bodies = [body({"user_id": "u0"}), body('{"user_id": "u\\u0030"}'), body({"user_id": "u1"}), body({"x": {"user_id": "u0"}}), "broken u0",
              '{"payload": {"user_id": "u0", "user_id": "u10"}, "payload": 1}', None]
    requests = [{"seq": k, "received_at": ts(1), "body": b} for k, b in enumerate(bodies)]
    frame(spark, "requests", [*requests, requests[0]]).write.parquet(table_path(folder, "requests"))
    baggage = {1: [("baggage", b"tier=pro,user_id=u0")], 2: [("baggage", b"my_user_id=u0")]}
    log = log_rows(spark, [("a", 1, '{"user_id": "u0"}'), ("b", 2, "{}"), ("c", 3, "{}")], baggage)
    log = log.union(frame(spark, "event_log", [{"topic": "events.search", "partition": 1, "offset": 9, "log_time": ts(1), "headers": baggage[1]}]))
    log.write.parquet(table_path(folder, "event_log"))
    stored = {"event_id": "a", "event_type": "t", "occurred_at": 1, "payload": '{"user_id": "u0"}', "created_at": ts(1)}
    frame(spark, "raw_events", [stored, stored, stored | {"payload": '{"user_id": "U0x"}'}]).write.parquet(table_path(folder, "raw_events"))

    found = erasure_jobs.erase_users(spark, folder, out_dir=out)
    assert sorted(map(tuple, found.collect())) == [("event_log", "u0", 3), ("raw_events", "u0", 2), ("requests", "u0", 3), ("requests", "u10", 1)]
    assert sorted(r.seq for r in read_table(spark, out, "requests").collect()) == [2, 3, 4, 6]
    assert [r.offset for r in read_table(spark, out, "event_log").collect()] == [2]
    assert read_table(spark, out, "raw_events").count() == 1
    assert erasure_jobs.erase_users(spark, out, out_dir=again).count() == 0
    assert erasure_jobs.erase_users(spark, folder, ["u1"]).collect() == [("requests", "u1", 1)]
