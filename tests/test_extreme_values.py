"""Values at the ends of their range, made up for the tests: times, chains of spans, outages, JSON texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions import json_scan
from eventide.functions.timeutil import floor_div, floor_ms, utc_month_of_ms
from eventide.operators import archive, traces, windows
from eventide.plans import custom_jobs
from eventide.plans.ingest_jobs import with_outage

ENDS = [-(2**63), -(2**63) + 1, -1, 0, 59_999, 2**63 - 1]


def test_times_of_any_size(spark):
    rows = spark.createDataFrame([(t,) for t in ENDS], "t long").select(
        "t", floor_ms(F.col("t"), 60_000).alias("w"), floor_div(F.col("t"), 60_000).alias("d"), utc_month_of_ms(F.col("t")).alias("m")).collect()
    for r in rows:
        assert r.d == r.t // 60_000 and r.w == max(r.t // 60_000 * 60_000, -(2**63))
    assert [r.m for r in rows] == ["0001-01", "0001-01", "1969-12", "1970-01", "1970-01", "9999-12"]


def test_late_marking_takes_times_of_any_size(spark):
    at = dt.datetime(2026, 3, 2)
    times = [2**63 - 1, -(2**63), 2**63 - 2]
    rows = spark.createDataFrame([("a", 0, k, at, t) for k, t in enumerate(times)], "event_type string, partition int, offset long, log_time timestamp, occurred_at long")
    marked = {r.offset: r.late for r in windows.mark_late(rows).collect()}
    assert marked == {0: False, 1: True, 2: False}
    assert sum(r.event_count for r in windows.final_window_counts(windows.mark_late(rows)).collect()) == 2


def test_depth_of_long_chains_and_circles(spark):
    chain = [("t", f"s{k}", f"s{k - 1}" if k else None) for k in range(200)]
    circle = [("c", "x", "y"), ("c", "y", "x"), ("o", "z", "gone")]
    found = traces.depths(spark.createDataFrame(chain + circle, "trace_id string, span_id string, parent_span_id string"))
    depth = {(r.trace_id, r.span_id): r.depth for r in found.collect()}
    assert all(depth["t", f"s{k}"] == k for k in range(1, 200))
    assert depth["c", "x"] == 0 and ("o", "z") not in depth


def test_overlapping_and_open_outages(spark):
    def hour(h: int) -> dt.datetime:
        return dt.datetime(2026, 3, 2, h)

    outages = [("a", hour(1), hour(4)), ("a", hour(2), hour(3)), ("a", hour(6), None), ("b", hour(0), hour(1))]
    rows = spark.createDataFrame([(h, "a", hour(h)) for h in range(8)] + [(9, None, hour(1))], "seq long, topic string, received_at timestamp")
    found = with_outage(rows, spark.createDataFrame(outages, "topic string, started_at timestamp, ended_at timestamp")).collect()
    assert len(found) == 9 and {r.seq for r in found if r.in_outage} == {1, 2, 3, 6, 7}


def test_long_numbers_and_escapes():
    assert json_scan.is_valid_json("9" * 5000)
    assert json_scan.scan_envelope('{"event_id": "a", "event_type": "b", "payload": {"n": %s}}' % ("9" * 5000))[0]
    assert json_scan.upper_field(r'{"currency": "e\/ur\n"}') == (True, r'{"currency": "E\/UR\n"}')


def test_time_differences_of_any_size(spark):
    at = dt.datetime(2026, 3, 2)
    rows = spark.createDataFrame([(t, at, at, f"id{t}", "a", "{}") for t in ENDS], "occurred_at long, created_at timestamp, received_at timestamp, event_id string, event_type string, payload string")
    mix = archive.archive_type_mix(rows).collect()
    assert sum(r.rows for r in mix) == len(ENDS)
    assert max(r.max_load_delay_ms for r in mix) == 2**63 - 1
    opened = rows.withColumns({"_open": F.lit(True), **{c: F.lit(None).cast("string") for c in ("result", "reason", "rule_id")}, "halted": F.lit(False)})
    judged = custom_jobs.future_time_rule().apply(opened)
    assert [r.occurred_at for r in judged.filter("result is not null").collect()] == [2**63 - 1]
