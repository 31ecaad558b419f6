"""Trace assembly and sampling over exported spans.

Spans exported twice count once. Everything is keyed by ``trace_id``: span
parents are resolved by an equi-join on (trace_id, span_id), depth by a few
such joins, and per-trace facts by one aggregate that the sampling
and search operators share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import quantiles
from eventide.session import materialize


def distinct_spans(spans: DataFrame) -> DataFrame:
    return spans.dropDuplicates(["trace_id", "span_id"])


def _ms_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def with_parent(spans: DataFrame) -> DataFrame:
    """Add parent_found and parent_start (null when the parent was never exported)."""
    parents = spans.select(F.col("trace_id").alias("_p_trace"), F.col("span_id").alias("_p_span"),
                           F.col("start_time").alias("parent_start"), F.lit(True).alias("parent_found"))
    joined = spans.join(parents, (spans["trace_id"] == parents["_p_trace"])
                        & (spans["parent_span_id"] == parents["_p_span"]), "left")
    return joined.drop("_p_trace", "_p_span").withColumn("parent_found", F.coalesce("parent_found", F.lit(False)))


def depths(spans: DataFrame) -> DataFrame:
    """(trace_id, span_id, depth): ancestors reachable through exported parents.

    Every span points to an ancestor and knows how far up it is, its parent at
    first. Each round it takes over the pointer of the span it points to, which
    doubles the distance: a chain of n spans takes log2(n) rounds. Spans whose
    parents run in a circle have no root and get depth 0.
    """
    known = spans.select("trace_id", F.col("span_id").alias("up"))
    edges = spans.select("trace_id", "span_id", F.col("parent_span_id").alias("up")).join(known, ["trace_id", "up"], "left_semi")
    at = materialize(edges.select("trace_id", "span_id", "up", F.lit(1).alias("depth")))
    longest = at.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        above = at.select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("_top"), F.col("depth").alias("_more"))
        at = materialize(at.join(above, ["trace_id", "up"], "left").select(
            "trace_id", "span_id", F.col("_top").alias("up"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")))
        if at.filter("up is not null").isEmpty():
            break
    return at.select("trace_id", "span_id", F.when(F.col("up").isNull(), F.col("depth")).otherwise(0).alias("depth"))


def trace_waterfall(spans: DataFrame) -> DataFrame:
    d = with_parent(distinct_spans(spans))
    by_trace = Window.partitionBy("trace_id")
    d = d.withColumns({
        "_trace_start": F.min("start_time").over(by_trace),
        "position": F.row_number().over(Window.partitionBy("trace_id").orderBy("start_time", "span_id")).cast("int"),
    })
    dep = depths(d.select("trace_id", "span_id", "parent_span_id"))
    out = d.join(dep, ["trace_id", "span_id"], "left")
    return out.select(
        "trace_id", "span_id", "service_name", "span_name",
        _ms_between(F.col("start_time"), F.col("_trace_start")).alias("offset_ms"),
        "duration_ms",
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
        (F.col("parent_span_id").isNotNull() & ~F.col("parent_found")).alias("orphan"),
        "position")


def trace_facts(spans: DataFrame) -> DataFrame:
    """One row per trace: start, duration, span count, services, root name, error flag."""
    d = distinct_spans(spans)
    end_us = F.unix_micros("start_time") + F.col("duration_ms") * 1000.0
    g = d.groupBy("trace_id").agg(
        F.min("start_time").alias("start"),
        F.max(end_us).alias("_end_us"),
        F.count(F.lit(1)).cast("int").alias("spans"),
        F.array_sort(F.collect_set("service_name")).alias("services"),
        F.min_by("span_name", F.when(F.col("parent_span_id").isNull(), F.struct("start_time", "span_id"))).alias(
            "_root_name"),
        F.count_if(F.col("parent_span_id").isNull()).alias("_roots"),
        F.max((F.col("status_code") == "ERROR") | F.coalesce(F.col("http_status") >= 500, F.lit(False))).alias(
            "has_error"))
    return g.select(
        "trace_id", "start", ((F.col("_end_us") - F.unix_micros("start")) / 1000.0).alias("duration_ms"),
        "spans", "services", F.when(F.col("_roots") > 0, F.col("_root_name")).alias("root_name"),
        F.coalesce("has_error", F.lit(False)).alias("has_error"))


def trace_search(spans: DataFrame, service: str | None = None) -> DataFrame:
    facts = trace_facts(spans)
    if service is None:
        return facts
    hits = spans.filter(F.col("service_name") == service).select("trace_id").distinct()
    return facts.join(hits, "trace_id", "left_semi")


def baseline_pick(trace_id: Column, fraction: float) -> Column:
    """Deterministic choice by trace id: a 64-bit hash mapped to [0, 1) below ``fraction``."""
    h = F.pmod(F.xxhash64(trace_id), F.lit(1 << 62).cast("bigint")).cast("double") / float(1 << 62)
    return h < F.lit(float(fraction))


def tail_sample(spans: DataFrame, slow_ms: float, fraction: float) -> DataFrame:
    facts = trace_facts(spans)
    reason = (F.when(F.col("has_error"), F.lit("error"))
              .when(F.col("duration_ms") >= F.lit(float(slow_ms)), F.lit("slow"))
              .when(baseline_pick(F.col("trace_id"), fraction), F.lit("baseline")))
    return facts.select("trace_id", reason.alias("reason"), "spans").filter(F.col("reason").isNotNull())


def sampled_spans(spans: DataFrame, kept_traces: DataFrame) -> DataFrame:
    """All spans of the kept traces (semi-join on trace_id)."""
    return distinct_spans(spans).join(kept_traces.select("trace_id"), "trace_id", "left_semi")


def stage_latency(spans: DataFrame) -> DataFrame:
    d = quantiles.summarised(
        distinct_spans(spans), ["service_name", "span_name"], "duration_ms", [0.95],
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("status_code") == "ERROR").alias("errors"),
        F.avg("duration_ms").alias("avg_ms"),
        F.max("duration_ms").alias("max_ms"))
    return d.withColumn("p95_ms", F.col("_q")[0]).drop("_q")


INGEST_SERVICE = "ingestion-api"
RULE_SPANS = ["rule.parse", "rule.lookup", "rule.validate", "rule.enrich", "rule.dedup"]


def ingest_latency_by_rule(spans: DataFrame) -> DataFrame:
    """Runs, time and share of the time of each ingest rule.

    The gate has no span: it takes from the start of the request's span to the start
    of the first rule below it.
    """
    d = distinct_spans(spans.filter(F.col("service_name") == INGEST_SERVICE))
    rules = d.filter(F.col("span_name").isin(RULE_SPANS))
    first = rules.groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(F.min("start_time").alias("_first"))
    gate = d.join(first, ["trace_id", "span_id"]).select(
        F.lit("gate").alias("rule"), F.greatest(_ms_between(F.col("_first"), F.col("start_time")), F.lit(0.0)).alias("ms"))
    runs = gate.unionByName(rules.select(F.substring_index("span_name", ".", -1).alias("rule"), F.col("duration_ms").alias("ms")))
    by_rule = quantiles.summarised(
        runs, ["rule"], "ms", [0.95],
        F.count(F.lit(1)).alias("runs"), F.sum("ms").alias("total_ms"), F.avg("ms").alias("avg_ms"), F.max("ms").alias("max_ms"))
    by_rule = by_rule.select("rule", "runs", "total_ms", "avg_ms", F.col("_q")[0].alias("p95_ms"), "max_ms")
    total = F.sum("total_ms").over(Window.partitionBy())  # over one row for each rule, six at most
    return by_rule.withColumn("share", F.when(total > 0, F.col("total_ms") / total))


def orphan_spans(spans: DataFrame) -> DataFrame:
    d = with_parent(distinct_spans(spans))
    missing = F.col("parent_span_id").isNotNull() & ~F.col("parent_found")
    early = F.col("parent_found") & (F.col("start_time") < F.col("parent_start"))
    problem = F.when(missing, F.lit("missing_parent")).when(early, F.lit("starts_before_parent"))
    return d.select("trace_id", "span_id", problem.alias("problem"),
                    F.when(early & ~missing, _ms_between(F.col("parent_start"), F.col("start_time"))).alias("skew_ms")
                    ).filter(F.col("problem").isNotNull())
