"""Ingest verdicts for hand-made requests (bodies are made up for the test)."""

from __future__ import annotations

import json

import pytest

from eventide.operators import ingest
from eventide.sources.registry import registry_from_entries, registry_table
from tests.helpers import frame, ts

T0 = 1_772_400_000_000_000

REGISTRY = [
    {"name": "heartbeat", "topic": "events.raw"},
    {"name": "page_view", "topic": "events.raw", "payload_validation": [{"field": "url", "required": True, "max_length": 2048}]},
    {"name": "purchase", "topic": "events.raw", "custom_processor": "purchaseEnrichment",
     "payload_validation": [{"field": "amount_cents", "required": True}, {"field": "currency", "required": True}]},
    {"name": "signup", "topic": "events.raw", "payload_validation": [
        {"field": "email", "required": True, "max_length": 10}, {"field": "plan", "required": False, "max_length": 4}]},
]


def env(eid, etype, payload, **extra):
    return json.dumps({"event_id": eid, "event_type": etype, "payload": payload, **extra})


CASES = [
    # seq, body, expected result, expected reason
    (1, "", "bad_request", "request body is empty"),
    (2, "not json", "invalid_payload", "invalid payload structure"),
    (3, json.dumps({"event_id": "h", "event_type": "heartbeat"}), "invalid_payload", "invalid payload structure"),
    (4, env("", "heartbeat", {}), "invalid_payload", "event_id is required"),
    (5, env("x", "", {}), "invalid_payload", "event_type is required"),
    (6, env("x", "Page_View", {"url": "/"}), "unregistered_type", "unregistered event_type"),
    (7, env("p1", "page_view", {"path": "/about"}), "invalid_payload", "payload.url is required"),
    (8, env("p2", "page_view", {"url": "u" * 2048}), "success", None),
    (9, env("p3", "page_view", {"url": "u" * 2049}), "invalid_payload", "payload.url exceeds max length 2048"),
    (10, env("p4", "page_view", json.dumps({"url": "/p/1"})), "success", None),
    (11, env("p4", "page_view", json.dumps({"url": "/p/1"})), "duplicate", "duplicate event_id"),
    (12, env("s1", "signup", {"email": "a@b.c", "plan": "enterprise"}), "invalid_payload", "payload.plan exceeds max length 4"),
    (13, env("s2", "signup", '{"email": "a", "email": "b"}'), "invalid_payload", "invalid payload structure"),
    (14, env("k1", "signup", {"plan": "x"}), "invalid_payload", "payload.email is required"),
    (15, env("k1", "signup", {"email": "ok@x.io"}), "success", None),
    (16, env("c1", "purchase", {"amount_cents": 1000, "currency": "usd"}), "success", None),
    (17, env("c2", "purchase", {"amount_cents": 5, "currency": 5}), "success", None),
    (18, env(" ", "heartbeat", "anything"), "success", None),
    (19, '{"event_id": 12, "event_type": "heartbeat", "payload": {}}', "invalid_payload", "invalid payload structure"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [{"seq": s, "received_at": ts(T0 + s * 1000), "client_ip": "10.0.0.1", "body": b} for s, b, _, _ in CASES]
    rows.append(dict(rows[9]))  # seq 10 landed twice
    reg = registry_table(registry_from_entries(spark, REGISTRY))
    out = ingest.verdicts(frame(spark, "requests", rows), reg).collect()
    return {r.seq: r for r in out}


def test_one_verdict_per_seq(verdicts):
    assert sorted(verdicts) == [c[0] for c in CASES]


@pytest.mark.parametrize("seq,body,result,reason", CASES)
def test_verdict(verdicts, seq, body, result, reason):
    r = verdicts[seq]
    assert (r.result, r.reason) == (result, reason)
    assert r.status == ingest.RESULT_STATUS[result]


def test_envelope_fields_are_null_when_parsing_fails(verdicts):
    for seq in (1, 2, 4):
        r = verdicts[seq]
        assert (r.event_id, r.event_type, r.occurred_at, r.payload) == (None, None, None, None)


def test_missing_time_defaults_to_receive_time(verdicts):
    assert verdicts[8].occurred_at == (T0 + 8 * 1000) // 1000


def test_enrichment_is_byte_exact(verdicts):
    assert verdicts[16].payload == '{"amount_cents": 1000, "currency": "USD"}'
    assert verdicts[17].payload == '{"amount_cents": 5, "currency": 5}'


def test_rejected_request_does_not_claim_its_id(verdicts):
    assert verdicts[14].result == "invalid_payload" and verdicts[15].result == "success"
