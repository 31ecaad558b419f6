"""Dashboard measures over scraped metric samples.

A series is ``(metric, labels)``; labels become a sorted entry array so they
can be grouped. Evaluation times ``t`` are epoch-aligned multiples of the step
between the first and last sample of the metrics in use.

Rates: a series' rate at ``t`` uses its samples in ``(t - range, t]``. The
increase is the sum of consecutive differences, where a drop means a counter
reset and counts the new value; it is divided by the seconds between the first
and last sample in range, with no extrapolation. Each sample is exploded into
the ``range / step`` evaluation times whose range holds it, and the delta to
its previous sample (one ``lag`` per series) counts at ``t`` only when that
previous sample is in range too. So a rate is one grouped aggregate; no
per-series state is collected.

Instant values: a series' value at ``t`` is its latest sample in
``(t - 5 min, t]`` (``max_by`` over the samples exploded into those ``t``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_div

STEP_S = 15
RANGE_S = 30
LOOKBACK_S = 300

REQUESTS_TOTAL = "traefik_entrypoint_requests_total"
SERVICE_REQUESTS_TOTAL = "traefik_service_requests_total"
HTTP_REQUESTS_TOTAL = "http_requests_total"
DURATION_BUCKET = "traefik_entrypoint_request_duration_seconds_bucket"
REQUEST_BYTES = "traefik_entrypoint_requests_bytes_total"
RESPONSE_BYTES = "traefik_entrypoint_responses_bytes_total"
OPEN_CONNECTIONS = "traefik_open_connections"
SERVER_UP = "traefik_service_server_up"


def with_series(samples: DataFrame) -> DataFrame:
    """Add ``series``: the labels as a sorted array of entries (groupable)."""
    return samples.withColumn("series", F.array_sort(F.map_entries("labels")))


def clean(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Samples of ``metrics``, one per (metric, series, ts), NaN values dropped."""
    s = with_series(samples.filter(F.col("metric").isin(list(metrics))))
    s = s.filter(~F.isnan("value") & F.col("value").isNotNull())
    return (s.groupBy("metric", "series", "ts")
            .agg(F.max("value").alias("value"), F.first("labels").alias("labels")))


def _ts_us(col: str = "ts") -> Column:
    return F.unix_micros(F.col(col))


def _eval_bounds(samples: DataFrame, step_s: int) -> tuple[Column, Column]:
    """First and last evaluation time (micros) as scalar subqueries."""
    step = step_s * 1_000_000
    bounds = samples.agg(F.min(_ts_us()).alias("lo"), F.max(_ts_us()).alias("hi"))
    lo = bounds.select((floor_div(F.col("lo") - 1, step) + 1) * step).scalar()
    hi = bounds.select(floor_div(F.col("hi"), step) * step).scalar()
    return lo, hi


def _explode_times(samples: DataFrame, step_s: int, span_s: int) -> DataFrame:
    """Each sample once per evaluation time t with t - span < ts <= t."""
    step = step_s * 1_000_000
    ts = _ts_us()
    first_t = (floor_div(ts - 1, step) + 1) * step  # smallest multiple of step >= ts
    count = floor_div(ts + span_s * 1_000_000 - 1 - first_t, step) + 1
    ks = F.sequence(F.lit(0).cast("bigint"), count - 1)
    return samples.withColumn("_t_us", F.explode(F.transform(ks, lambda k: first_t + k * step)))


def series_rates(samples: DataFrame, metrics: Sequence[str], range_s: int = RANGE_S, step_s: int = STEP_S
                 ) -> DataFrame:
    """(metric, series, labels, t, rate) for every series with a rate at t."""
    s = clean(samples, metrics)
    lo, hi = _eval_bounds(s, step_s)
    w = Window.partitionBy("metric", "series").orderBy("ts")
    s = s.withColumns({
        "_prev_v": F.lag("value").over(w),
        "_prev_us": F.lag(_ts_us()).over(w),
    })
    delta = F.when(F.col("value") >= F.col("_prev_v"), F.col("value") - F.col("_prev_v")).otherwise(F.col("value"))
    s = s.withColumn("_delta", F.when(F.col("_prev_v").isNotNull(), delta))
    e = _explode_times(s, step_s, range_s).filter((F.col("_t_us") >= lo) & (F.col("_t_us") <= hi))
    in_range = F.col("_prev_us") > F.col("_t_us") - F.lit(range_s * 1_000_000)
    g = e.groupBy("metric", "series", "_t_us").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(in_range, F.col("_delta")).otherwise(F.lit(0.0))).alias("_inc"),
        F.min(_ts_us()).alias("_first"), F.max(_ts_us()).alias("_last"),
        F.first("labels").alias("labels"))
    return g.filter(F.col("_n") >= 2).select(
        "metric", "series", "labels", F.timestamp_micros("_t_us").alias("t"),
        (F.col("_inc") / ((F.col("_last") - F.col("_first")) / F.lit(1_000_000.0))).alias("rate"))


def counter_rate(samples: DataFrame, metric: str = REQUESTS_TOTAL, range_s: int = RANGE_S, step_s: int = STEP_S
                 ) -> DataFrame:
    return (series_rates(samples, [metric], range_s, step_s).groupBy("t")
            .agg(F.sum("rate").alias("rate_per_s"), F.count(F.lit(1)).cast("int").alias("series")))


def rate_by_label(samples: DataFrame, label: str = "entrypoint") -> DataFrame:
    metric = SERVICE_REQUESTS_TOTAL if label == "service" else REQUESTS_TOTAL
    r = series_rates(samples, [metric])
    return (r.groupBy("t", F.col("labels")[label].alias("value"))
            .agg(F.sum("rate").alias("rate_per_s")))


def instant_values(samples: DataFrame, metrics: Sequence[str], lookback_s: int = LOOKBACK_S, step_s: int = STEP_S
                   ) -> DataFrame:
    """(metric, series, labels, t, value): latest sample in (t - lookback, t]."""
    s = clean(samples, metrics)
    lo, hi = _eval_bounds(s, step_s)
    e = _explode_times(s, step_s, lookback_s).filter((F.col("_t_us") >= lo) & (F.col("_t_us") <= hi))
    return (e.groupBy("metric", "series", "_t_us")
            .agg(F.max_by("value", "ts").alias("value"), F.first("labels").alias("labels"))
            .select("metric", "series", "labels", F.timestamp_micros("_t_us").alias("t"), "value"))


def total_requests(samples: DataFrame) -> DataFrame:
    """Sum of latest counter values, from the first candidate metric that has any."""
    v = instant_values(samples, [REQUESTS_TOTAL, SERVICE_REQUESTS_TOTAL, HTTP_REQUESTS_TOTAL])
    v = v.filter((F.col("metric") != REQUESTS_TOTAL) | (F.col("labels")["entrypoint"] == "web"))
    priority = (F.when(F.col("metric") == REQUESTS_TOTAL, 0)
                .when(F.col("metric") == SERVICE_REQUESTS_TOTAL, 1).otherwise(2))
    per = v.groupBy("t", "metric").agg(F.sum("value").alias("total"), F.first(priority).alias("_p"))
    return (per.groupBy("t").agg(F.min_by(F.struct(F.col("metric").alias("source"), "total"), F.col("_p")).alias("w"))
            .select("t", "w.source", "w.total"))


def histogram_quantiles(samples: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Quantiles in ms from cumulative bucket rates, interpolated within the bucket."""
    r = series_rates(samples, [DURATION_BUCKET])
    le = F.col("labels")["le"]
    bound = F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))
    per = (r.withColumn("_le", bound).filter(F.col("_le").isNotNull())
           .groupBy("t", "_le").agg(F.sum("rate").alias("_rate")))
    per_t = per.groupBy("t").agg(F.array_sort(F.collect_list(F.struct("_le", "_rate"))).alias("b"))
    total = F.try_element_at(F.filter("b", lambda x: x["_le"] == float("inf")), F.lit(1))["_rate"]
    finite_max = F.array_max(F.transform(F.filter("b", lambda x: x["_le"] != float("inf")), lambda x: x["_le"]))
    per_t = per_t.withColumns({"_total": total, "_finite_max": finite_max}).filter(F.col("_total").isNotNull())

    def quantile(q: float) -> Column:
        rank = F.col("_total") * F.lit(q)
        idx = F.array_position(F.transform("b", lambda x: x["_rate"] >= rank), True).cast("int")
        cur = F.try_element_at(F.col("b"), idx)
        prev = F.when(idx > 1, F.try_element_at(F.col("b"), idx - 1))
        u, c = cur["_le"], cur["_rate"]
        lo = F.coalesce(prev["_le"], F.lit(0.0))
        p = F.coalesce(prev["_rate"], F.lit(0.0))
        inner = lo + (u - lo) * (rank - p) / (c - p)
        value = F.when(idx == 0, F.lit(None)).when(u == float("inf"), F.col("_finite_max")).otherwise(inner)
        return F.when(F.col("_total") > 0, value * 1000.0)

    names = [f"p{int(round(q * 100))}_ms" for q in qs]
    return per_t.select("t", *[quantile(q).alias(n) for q, n in zip(qs, names)])


def success_rate(samples: DataFrame) -> DataFrame:
    r = series_rates(samples, [REQUESTS_TOTAL])
    code = F.col("labels")["code"]
    good = F.coalesce((F.length(code) == 3) & code.startswith("2"), F.lit(False))
    g = r.groupBy("t").agg(F.sum(F.when(good, F.col("rate")).otherwise(0.0)).alias("_good"),
                           F.sum("rate").alias("_all"))
    return g.select("t", F.when(F.col("_all") != 0, F.col("_good") / F.col("_all") * 100).alias("success_pct"))


def bandwidth(samples: DataFrame) -> DataFrame:
    r = series_rates(samples, [REQUEST_BYTES, RESPONSE_BYTES])
    g = r.groupBy("t").agg(
        F.sum(F.when(F.col("metric") == REQUEST_BYTES, F.col("rate"))).alias("in_bytes_per_s"),
        F.sum(F.when(F.col("metric") == RESPONSE_BYTES, F.col("rate"))).alias("out_bytes_per_s"))
    return g


def avg_payload_size(samples: DataFrame) -> DataFrame:
    r = series_rates(samples, [REQUEST_BYTES, REQUESTS_TOTAL])
    g = r.groupBy("t").agg(
        F.sum(F.when(F.col("metric") == REQUEST_BYTES, F.col("rate"))).alias("_bytes"),
        F.sum(F.when(F.col("metric") == REQUESTS_TOTAL, F.col("rate"))).alias("_reqs"))
    return g.filter(F.col("_bytes").isNotNull() & F.col("_reqs").isNotNull()).select(
        "t", F.when(F.col("_reqs") != 0, F.col("_bytes") / F.col("_reqs")).alias("avg_bytes"))


def gauge_totals(samples: DataFrame) -> DataFrame:
    v = instant_values(samples, [OPEN_CONNECTIONS, SERVER_UP])
    return v.groupBy("t").agg(
        F.sum(F.when(F.col("metric") == OPEN_CONNECTIONS, F.col("value"))).alias("open_connections"),
        F.sum(F.when(F.col("metric") == SERVER_UP, F.col("value"))).alias("servers_up"))


# Dashboard panels: name, reduction, base colour, then (threshold, colour) steps.
PANELS = [
    ("total", "last", "blue", [(1_000, "green")]),
    ("request_rate", "max", "green", [(1_500, "orange"), (3_000, "red")]),
    ("p95_latency", "max", "green", [(100, "yellow"), (500, "red")]),
    ("success_rate", "mean", "red", [(99, "green")]),
    ("bandwidth_in", "max", "blue", [(10_485_760, "purple")]),
    ("avg_payload", "max", "green", [(102_400, "orange"), (524_288, "red")]),
]


def _band(value: Column, base: str, steps) -> Column:
    expr = F.lit(base)
    for threshold, colour in steps:
        expr = F.when(value >= F.lit(float(threshold)), F.lit(colour)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def series_summary(samples: DataFrame) -> DataFrame:
    """One figure and colour band per panel, from the panel's per-step series."""
    sources = {
        "total": total_requests(samples).select("t", F.col("total").alias("v")),
        "request_rate": counter_rate(samples).select("t", F.col("rate_per_s").alias("v")),
        "p95_latency": histogram_quantiles(samples).select("t", F.col("p95_ms").alias("v")),
        "success_rate": success_rate(samples).select("t", F.col("success_pct").alias("v")),
        "bandwidth_in": bandwidth(samples).select("t", F.col("in_bytes_per_s").alias("v")),
        "avg_payload": avg_payload_size(samples).select("t", F.col("avg_bytes").alias("v")),
    }
    parts = []
    for name, reduction, base, steps in PANELS:
        src = sources[name].filter(F.col("v").isNotNull())
        agg = {"last": F.max_by("v", "t"), "max": F.max("v"), "mean": F.avg("v")}[reduction]
        one = src.agg(agg.alias("value")).select(F.lit(name).alias("panel"), F.lit(reduction).alias("reduction"),
                                                 F.col("value").cast("double").alias("value"))
        parts.append(one.withColumn("band", _band(F.col("value"), base, steps)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_region_counts(samples: DataFrame) -> DataFrame:
    """Grow-only counter replicas merged: max per region, then summed over regions."""
    s = samples.filter(F.col("metric").endswith("_total") & ~F.isnan("value") & F.col("value").isNotNull())
    rest = F.map_filter("labels", lambda k, v: ~k.isin("instance", "region"))
    key = F.array_join(F.transform(F.array_sort(F.map_entries(rest)),
                                   lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")
    per_region = (s.groupBy("metric", key.alias("series_labels"), F.col("labels")["region"].alias("region"))
                  .agg(F.max("value").alias("v")))
    return per_region.groupBy("metric", "series_labels").agg(
        F.sum("v").alias("merged"), F.count(F.lit(1)).cast("int").alias("regions"))
