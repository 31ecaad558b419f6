"""Gateway traffic analytics over the access log.

Every operator first takes one row per ``seq`` (lines shipped twice are the
same request), then aggregates by its keys. Aggregates are decomposable
(counts, sums, min/max, mergeable sketches) so Spark combines them map-side;
a hot client or service is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import iputil, quantiles, sequence
from eventide.functions.joins import bounded_broadcast
from eventide.functions.timeutil import floor_timestamp
from eventide.operators.ratelimit import distinct_lines

QS = [0.5, 0.9, 0.95, 0.99]
TARGET_RATE = 1_667


def _is_error(status: Column) -> Column:
    return ~status.between(200, 299)


def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def ip_allow_list(lines: DataFrame, cidrs=iputil.PRIVATE_RANGES) -> DataFrame:
    allowed = iputil.in_ranges(F.col("client_ip"), cidrs)
    return distinct_lines(lines.select("seq", "client_ip")).select(
        "seq", "client_ip", allowed.alias("allowed"), F.when(~allowed, F.lit(403)).cast("int").alias("status"))


def outcome_counts(lines: DataFrame) -> DataFrame:
    s = F.col("status")
    return (distinct_lines(lines.select("seq", "ts", "entry_point", "status"))
            .groupBy(floor_timestamp(F.col("ts"), 3_600).alias("hour"), "entry_point")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(s.isin(200, 202)).alias("success"),
                 F.count_if(s == 429).alias("throttled"),
                 F.count_if(s == 503).alias("unavailable"))
            .select("hour", "entry_point", "requests", "success",
                    (F.col("requests") - F.col("success")).alias("failed"), "throttled", "unavailable"))


def latency_stats(latency: Column) -> list[Column]:
    """avg, min and max of non-null latencies."""
    return [F.avg(latency).alias("avg_ms"), F.min(latency).alias("min_ms"), F.max(latency).alias("max_ms")]


def latency_summary(lines: DataFrame) -> DataFrame:
    d = distinct_lines(lines.select("seq", "ts", "service", "status", "latency_ms"))
    g = quantiles.summarised(
        d, ["service"], "latency_ms", QS,
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count_if(_is_error(F.col("status"))).alias("_errors"),
        *latency_stats(F.col("latency_ms")))
    span = _seconds_between(F.col("_first"), F.col("_last"))
    return g.select(
        "service", "requests",
        F.when(span > 0, F.col("requests") / span).alias("rate_per_s"),
        (F.col("_errors") / F.col("requests")).alias("error_rate"),
        "avg_ms", "min_ms",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p95_ms"), F.col("_q")[3].alias("p99_ms"), "max_ms")


def latency_summary_approx(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (service, minute): exact counts and max, sketch-based p50/p95/p99."""
    d = distinct_lines(lines.select("seq", "ts", "service", "status", "latency_ms"))
    q = quantiles.approx(F.col("latency_ms"), [0.5, 0.95, 0.99], accuracy)
    g = d.groupBy("service", floor_timestamp(F.col("ts"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_error(F.col("status"))).alias("errors"),
        F.max("latency_ms").alias("max_ms"),
        q.alias("_q"))
    return g.select("service", "minute", "requests", "errors", "max_ms",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def slo_report(lines: DataFrame, target_rate: float = TARGET_RATE, min_requests: int = 10_000,
               max_error_volume: float = 0.01, max_p95_ms: float = 300.0, max_error_latency: float = 0.005
               ) -> DataFrame:
    d = distinct_lines(lines.select("seq", "ts", "service", "status", "latency_ms"))
    g = quantiles.summarised(
        d.withColumn("hour", floor_timestamp(F.col("ts"), 3_600)), ["service", "hour"], "latency_ms", [0.95],
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_error(F.col("status"))).alias("_errors"))
    rate = F.col("requests") / F.lit(3_600.0)
    err = F.col("_errors") / F.col("requests")
    p95 = F.col("_q")[0]
    return g.select(
        "service", "hour", "requests", rate.alias("rate_per_s"),
        (rate / F.lit(float(target_rate)) * 100).alias("target_pct"),
        err.alias("error_rate"), p95.alias("p95_ms"),
        ((F.col("requests") >= min_requests) & (err < max_error_volume)).alias("volume_pass"),
        F.coalesce((p95 < max_p95_ms) & (err < max_error_latency), F.lit(False)).alias("latency_pass"))


def error_ratio_alerts(lines: DataFrame, period_s: int = 10, max_5xx: float = 0.5, max_network: float = 0.3
                       ) -> DataFrame:
    s = F.col("status")
    d = distinct_lines(lines.select("seq", "ts", "service", "status"))
    g = d.groupBy("service", floor_timestamp(F.col("ts"), period_s).alias("period_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s.between(500, 599)).alias("_5xx"),
        F.count_if(s.between(0, 599)).alias("_known"),
        F.count_if(s.isin(502, 504)).alias("_net"))
    r5 = F.try_divide(F.col("_5xx"), F.col("_known"))
    rn = F.col("_net") / F.col("requests")
    return g.select("service", "period_start", "requests", r5.alias("ratio_5xx"), rn.alias("ratio_network"),
                    F.coalesce((r5 > max_5xx) | (rn > max_network), rn > max_network).alias("alert"))


def client_traffic_profile(lines: DataFrame) -> DataFrame:
    """Per client: volume, share, errors, bytes, first/last seen and the busiest second.

    Two decomposable aggregation levels (client and second, then client), so
    the busiest second needs no join.
    """
    s = F.col("status")
    d = distinct_lines(lines.select("seq", "ts", "client_ip", "status", "bytes_in", "bytes_out"))
    per_second = d.groupBy("client_ip", floor_timestamp(F.col("ts"), 1).alias("_sec")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_is_error(s)).alias("_err"),
        F.count_if(s == 429).alias("_thr"),
        F.sum("bytes_in").alias("_bin"), F.sum("bytes_out").alias("_bout"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    per_client = per_second.groupBy("client_ip").agg(
        F.sum("_n").alias("requests"), F.sum("_err").alias("errors"), F.sum("_thr").alias("throttled"),
        F.sum("_bin").alias("bytes_in"), F.sum("_bout").alias("bytes_out"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"), F.max("_n").alias("peak_per_s"))
    total = d.select(F.count(F.lit(1))).scalar()
    return per_client.select(
        "client_ip", F.col("requests").cast("bigint").alias("requests"), (F.col("requests") / total).alias("share"),
        F.col("errors").cast("bigint").alias("errors"), F.col("throttled").cast("bigint").alias("throttled"),
        F.col("bytes_in").cast("bigint").alias("bytes_in"), F.col("bytes_out").cast("bigint").alias("bytes_out"),
        "first_seen", "last_seen", F.col("peak_per_s").cast("bigint").alias("peak_per_s"))


def load_test_report(lines: DataFrame, client: str, gap_s: float, min_requests: int = 10_000,
                     max_error_rate: float = 0.01) -> DataFrame:
    """One row per run of ``client``: a new run starts after a gap longer than ``gap_s``."""
    gap_us = int(round(gap_s * 1_000_000))
    d = (distinct_lines(lines.filter(F.col("client_ip") == client)
                        .select("seq", "ts", "client_ip", "status", "latency_ms"))
         .withColumn("_ts_us", F.unix_micros("ts")))
    runs = sequence.segments(d, ["client_ip"], "_ts_us", "seq", gap_us, strict=True)
    g = quantiles.summarised(
        runs, ["segment"], "latency_ms", QS,
        F.min("ts").alias("run_start"), F.max("ts").alias("run_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_error(F.col("status"))).alias("errors"),
        *latency_stats(F.col("latency_ms")))
    span = _seconds_between(F.col("run_start"), F.col("run_end"))
    err = F.col("errors") / F.col("requests")
    return g.select(
        "run_start", "run_end", "requests", F.when(span > 0, F.col("requests") / span).alias("rate_per_s"),
        "errors", err.alias("error_rate"), "avg_ms", "min_ms",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p95_ms"), F.col("_q")[3].alias("p99_ms"), "max_ms",
        ((F.col("requests") >= min_requests) & (err < max_error_rate)).alias("passed"))


def key_loads(requests: DataFrame, key: str = "client_ip") -> DataFrame:
    return distinct_lines(requests.select("seq", key)).groupBy(key).agg(F.count(F.lit(1)).alias("load"))


def hot_keys(requests: DataFrame, multiplier: float, key: str = "client_ip") -> DataFrame:
    """Keys whose load exceeds the mean load per key times ``multiplier``."""
    loads = key_loads(requests, key)
    stats = loads.agg(F.sum("load").alias("total"), F.count(F.lit(1)).alias("keys"))
    total = stats.select("total").scalar()
    mean = stats.select(F.col("total") / F.col("keys")).scalar()
    return loads.filter(F.col("load") > mean * F.lit(float(multiplier))).select(
        key, "load", mean.alias("mean_load"), (F.col("load") / total).alias("share"))


SUB_KEYS = 8


def salt_hot_keys(requests: DataFrame, multiplier: float, key: str = "client_ip", sub_keys: int = SUB_KEYS
                  ) -> DataFrame:
    """sub_key in [0, sub_keys) for rows of hot keys (a hash of the row's seq), 0 otherwise.

    The hot-key list is small by construction (at most 1/multiplier of the
    keys) and is broadcast after a row-count check.
    """
    hot = bounded_broadcast(hot_keys(requests, multiplier, key).select(
        F.col(key).alias("_hot_key"), F.lit(True).alias("_hot")))
    rows = distinct_lines(requests.select("seq", key))
    joined = rows.join(hot, rows[key].eqNullSafe(hot["_hot_key"]), "left")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    sub = F.when(is_hot, F.pmod(F.xxhash64(F.col("seq")), F.lit(sub_keys))).otherwise(F.lit(0)).cast("int")
    return joined.select("seq", key, is_hot.alias("is_hot"), sub.alias("sub_key"))
