"""Trace depth and orphans on a hand-built trace; registry resolution rules."""

from __future__ import annotations

from eventide.operators import traces
from eventide.sources.registry import registry_from_entries, registry_table
from tests.helpers import frame, ts


def span(sid, parent, start, trace="t1"):
    return {"trace_id": trace, "span_id": sid, "parent_span_id": parent, "service_name": "api", "span_name": sid,
            "span_kind": "SERVER", "start_time": ts(start), "duration_ms": 5.0, "status_code": "OK", "http_status": 200}


def test_depth_orphans_and_positions(spark):
    rows = [span("a", None, 10), span("b", "a", 20), span("c", "b", 30), span("d", "missing", 5), span("c", "b", 30)]
    out = {r.span_id: (r.depth, r.orphan, r.position, r.offset_ms)
           for r in traces.trace_waterfall(frame(spark, "spans", rows)).collect()}
    assert out == {"d": (0, True, 1, 0.0), "a": (0, False, 2, 0.005), "b": (1, False, 3, 0.015),
                   "c": (2, False, 4, 0.025)}


def test_last_valid_entry_wins(spark):
    entries = [
        {"name": "page_view", "topic": "events.raw", "payload_validation": [{"field": "url", "required": True, "max_length": 10}]},
        {"name": "", "topic": "events.raw"},
        {"name": "promo", "topic": ""},
        {"name": "page_view", "topic": "events.raw", "payload_validation": [{"field": "url", "required": True, "max_length": 20}],
         "custom_processor": ""},
        {"name": "Page_View", "topic": "events.other", "custom_processor": "x"},
    ]
    reg = {r.name: r for r in registry_table(registry_from_entries(spark, entries)).collect()}
    assert set(reg) == {"page_view", "Page_View"}
    assert reg["page_view"].payload_validation[0].max_length == 20 and reg["page_view"].processor is None
    assert reg["Page_View"].processor == "x"


def test_sampled_spans_are_whole_kept_traces(spark):
    slow = dict(span("s1", None, 0, "slow"), duration_ms=5_000.0)
    rows = [span("e1", None, 0, "err"), dict(span("e2", "e1", 10, "err"), status_code="ERROR"),
            slow, span("s2", "s1", 10, "slow"), span("s2", "s1", 10, "slow"),
            span("n1", None, 0, "plain"), span("n2", "n1", 10, "plain")]
    spans = frame(spark, "spans", rows)
    kept = traces.tail_sample(spans, slow_ms=1_000.0, fraction=0.0)
    out = sorted((r.trace_id, r.span_id) for r in traces.sampled_spans(spans, kept).collect())
    assert out == [("err", "e1"), ("err", "e2"), ("slow", "s1"), ("slow", "s2")]
    everything = traces.sampled_spans(spans, traces.tail_sample(spans, slow_ms=1_000.0, fraction=1.0))
    assert everything.count() == 6


def test_trace_sample_spans_on_tables(spark, data_dir):
    _check_trace_sample_spans(spark, data_dir)


def test_trace_sample_spans_on_odd_rows(spark, odd_dir):
    _check_trace_sample_spans(spark, odd_dir)


def _check_trace_sample_spans(spark, data_dir):
    from collections import Counter

    from eventide.plans import metric_jobs
    from eventide.sources.tables import read_table

    kept = {r.trace_id: r.spans for r in metric_jobs.tail_sample(spark, data_dir).collect()}
    out = metric_jobs.trace_sample_spans(spark, data_dir).toPandas()
    assert Counter(out["trace_id"]) == Counter(kept)
    spans = read_table(spark, data_dir, "spans").toPandas().drop_duplicates()
    expected = spans[spans["trace_id"].isin(list(kept))]
    key = ["trace_id", "span_id", "start_time"]
    assert sorted(map(tuple, out[key].astype(str).values)) == sorted(map(tuple, expected[key].astype(str).values))
