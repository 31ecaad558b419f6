"""Smaller jobs give what a plain count over the same rows gives."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.operators import metrics, traffic
from eventide.plans import archive_jobs, ingest_jobs, log_jobs
from eventide.sources.tables import read_table
from tests.helpers import frame, ts


def test_counts_by_any_field(spark, odd_dir):
    events = log_jobs.project_events(spark, odd_dir).collect()
    assert events
    for field, column in [("eventType", "event_type"), ("eventId", "event_id"), ("payload", "payload"), ("else", "event_type")]:
        wanted = Counter((e[column], e.occurred_at // 60_000 * 60_000) for e in events)
        found = log_jobs.count_by_field(spark, odd_dir, field).collect()
        assert {(r.group_value, r.window_start): r.event_count for r in found} == wanted


def test_type_filter_is_exact(spark, odd_dir):
    kinds = Counter(e.event_type for e in log_jobs.project_events(spark, odd_dir).collect())
    for allowed in (["page_view"], ["PAGE_VIEW", "page_view "], ["", "signup"], [], None):
        found = Counter(r.event_type for r in log_jobs.filter_by_type(spark, odd_dir, allowed).collect())
        assert found == (Counter({k: n for k, n in kinds.items() if k in allowed}) if allowed else kinds)


def test_deliveries(spark, odd_dir):
    stored = Counter(r.event_id for r in read_table(spark, odd_dir, "raw_events").select("event_id").collect())
    accepted = {r.event_id for r in ingest_jobs.ingest_verdicts(spark, odd_dir).filter("result = 'success'").select("event_id").collect()}
    found = archive_jobs.delivery_reconciliation(spark, odd_dir).collect()
    assert {r.event_id: (r.delivered, r.archived_rows) for r in found} == {i: (stored[i] > 0, stored[i]) for i in accepted}


def test_hot_keys_are_spread_evenly(spark):
    rows = spark.range(20_000).select(F.col("id").alias("seq"), F.when(F.col("id") < 16_000, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("client_ip"))
    found = traffic.salt_hot_keys(rows.union(rows.limit(50)), 100.0).collect()
    assert len(found) == 20_000
    assert all(r.is_hot == (r.client_ip == "hot") and (r.is_hot or r.sub_key == 0) for r in found)
    loads = Counter(r.sub_key for r in found if r.is_hot)
    assert sorted(loads) == list(range(8)) and all(1_800 < n < 2_200 for n in loads.values())


def test_totals_take_the_first_metric_with_a_value(spark):
    names = ["traefik_entrypoint_requests_total", "traefik_service_requests_total"]
    series = [(names[0], {"entrypoint": "web", "code": "200"}, [(0, 5.0), (20, 9.0)]), (names[0], {"entrypoint": "web", "code": "500"}, [(10, 1.0), (25, float("nan"))]),
              (names[0], {"entrypoint": "metrics"}, [(0, 100.0)]), (names[1], {"service": "a"}, [(0, 50.0), (390, 70.0)])]
    samples = frame(spark, "metric_samples", [{"metric": m, "labels": labels, "ts": ts(t * 1_000_000), "value": v} for m, labels, points in series for t, v in points])
    wanted = {}
    for t in range(0, 391, 15):
        held = defaultdict(list)
        for metric, labels, points in series:
            values = [v for at, v in points if t - 300 < at <= t and v == v]
            if values and labels.get("entrypoint") != "metrics":
                held[metric].append(values[-1])
        source = next((n for n in names if held[n]), None)
        if source:
            wanted[ts(t * 1_000_000)] = (source, sum(held[source]))
    found = {r.t: (r.source, r.total) for r in metrics.total_requests(samples).collect()}
    assert found == wanted and {s for s, _ in found.values()} == set(names)
