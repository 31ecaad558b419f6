"""Lost events, latencies, registry changes and billing on small inputs made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

from eventide.functions import json_scan
from eventide.operators import archive, ingest, traces
from eventide.sources.registry import registry_from_entries, registry_table
from tests.helpers import frame, ts

HOUR = 3_600_000_000


def body(event_id, kind, payload) -> str:
    return json.dumps({"event_id": event_id, "event_type": kind, "payload": payload})


def requests(spark, bodies):
    return frame(spark, "requests", [{"seq": k, "received_at": ts(HOUR + k * 1000), "client_ip": "10.0.0.1", "body": b} for k, b in bodies])


def registry(spark, *names, topic="events.raw"):
    return registry_table(registry_from_entries(spark, [{"name": n, "topic": topic} for n in names]))


def test_only_duplicates_with_other_content_are_losses(spark):
    landed = [(1, body("a", "click", {"n": 1})), (2, body("a", "click", {"n": 1})), (3, body("a", "click", {"n": 2})),
              (3, body("a", "click", {"n": 2})), (4, body("a", "view", '{"n": 1}')), (5, body("b", "click", {})), (6, "no json")]
    found = ingest.id_reuse_losses(ingest.verdicts(requests(spark, landed), registry(spark, "click", "view"))).collect()
    assert {tuple(r) for r in found} == {(3, "a", 1, False, True), (4, "a", 1, True, False)} and len(found) == 2


def test_send_latency_counts_clocks_ahead_apart(spark):
    landed = [(k, body(f"e{k}", "click", {})) for k in (0, 1, 2, 3, 4, 4)]
    sends = frame(spark, "client_sends", [{"seq": k, "sent_at": ts(HOUR + k * 1000 - early)} for k, early in
                                          [(0, 10_000), (1, 20_500), (1, 20_500), (2, -5), (4, 0), (99, 1)]])
    r = ingest.send_latency(ingest.verdicts(requests(spark, landed), registry(spark, "click")), sends).collect()
    assert [tuple(x)[1:] for x in r] == [("click", 5, 3, 1, 10.0, 19.45, 20.29, 20.5)]


def test_a_new_type_can_take_an_id_from_a_later_request(spark):
    landed = requests(spark, [(1, body("a", "new", {})), (2, body("a", "click", {})), (3, body("b", "click", {})), (4, "")])
    before, after = (ingest.verdicts(landed, registry(spark, *names)) for names in (["click"], ["click", "new"]))
    assert {tuple(r) for r in ingest.verdict_changes(before, after).collect()} == {
        ("new", "unregistered_type", None, "success", "events.raw", 1), ("click", "success", "events.raw", "duplicate", "events.raw", 1)}
    assert ingest.verdict_changes(after, after).count() == 0


def test_purchases_are_billed_once_by_day_and_currency(spark):
    day = 86_400_000
    rows = [("a", "purchase", -1, '{"amount_cents": 5, "currency": "eur"}', 1), ("a", "purchase", 0, '{"amount_cents": 9, "currency": "EUR"}', 2),
            ("b", "purchase", -day, '{"amount_cents": -7, "currency": "\\u0045uR"}', 1), ("c", "purchase", -1, '{"amount_cents": 1.0, "currency": "EUR"}', 1),
            ("d", "purchase", -1, '{"amount_cents": 1, "amount_cents": 1, "currency": "EUR"}', 1), ("e", "purchase", 0, '{"amount_cents": 9223372036854775807, "currency": "ß"}', 1),
            ("f", "purchase", 0, '{"amount_cents": 9223372036854775807, "currency": "ß"}', 1), ("g", "Purchase", 0, "{}", 1), ("h", "click", 0, "{}", 1), ("h", "purchase", 0, "{}", 2)]
    table = frame(spark, "raw_events", [dict(zip(["event_id", "event_type", "occurred_at", "payload", "created_at"], [*r[:4], ts(r[4])])) for r in rows])
    assert {tuple(r) for r in archive.daily_purchases(table).collect()} == {
        (-1, "EUR", 2, Decimal(-2)), (-1, None, 2, None), (0, "ß", 2, Decimal(2 * (2**63 - 1)))}


def test_time_of_ingest_rules(spark):
    def span(span_id, parent, name, start_ms, ms, service="ingestion-api"):
        return {"trace_id": "t", "span_id": span_id, "parent_span_id": parent, "service_name": service, "span_name": name, "start_time": ts(start_ms * 1000), "duration_ms": ms}

    rows = [span("r", None, "POST /events", 10, 9.0), span("p", "r", "rule.parse", 12, 2.0), span("p", "r", "rule.parse", 12, 2.0), span("d", "r", "rule.dedup", 14, 4.0),
            span("s", None, "POST /events", 30, 9.0), span("q", "s", "rule.parse", 29, 0.0), span("x", "r", "rule.other", 1, 50.0), span("y", "r", "rule.parse", 1, 50.0, "other")]
    found = {r.rule: tuple(r)[1:] for r in traces.ingest_latency_by_rule(frame(spark, "spans", rows)).collect()}
    assert found == {"gate": (2, 2.0, 1.0, 1.9, 2.0, 0.25), "parse": (2, 2.0, 1.0, 1.9, 2.0, 0.25), "dedup": (1, 4.0, 4.0, 4.0, 4.0, 0.5)}


def test_json_nested_to_any_depth():
    deep = '{"a": ' * 50_000 + "[ ]" + "}" * 50_000
    lists = "[1, " * 50_000 + '{"k": {}, "l": "x"}' + "]" * 50_000
    for text in (deep, lists):
        assert json_scan.is_valid_json(text) and not json_scan.is_valid_json(text[:-1]) and not json_scan.is_valid_json(text + "]")
        assert json_scan.scan_envelope('{"event_id": "a", "event_type": "b", "payload": %s}' % text)[3] == text
    for wrong in ("[1, " * 50_000 + "]" * 50_000, '{"a" ' * 50_000, "[" * 50_000 + "}" * 50_000, '{"a": ' * 50_000 + '{"b": 1, }' + "}" * 50_000):
        assert not json_scan.is_valid_json(wrong)
