"""Jobs over the gateway access log, the request table and resource probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ratelimit, resources, traffic
from eventide.sources.tables import read_table

LOAD_TEST_CLIENT = "10.40.3.17"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def ip_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.ip_allow_list(_lines(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.outcome_counts(_lines(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.latency_summary(_lines(spark, data_dir))


def latency_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.latency_summary_approx(_lines(spark, data_dir))


def slo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.slo_report(_lines(spark, data_dir))


def error_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.error_ratio_alerts(_lines(spark, data_dir))


def client_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.client_traffic_profile(_lines(spark, data_dir))


def load_test_report(spark: SparkSession, data_dir: str, client: str = LOAD_TEST_CLIENT,
                     gap_s: float = 60.0) -> DataFrame:
    return traffic.load_test_report(_lines(spark, data_dir), client, gap_s)


def throttle(spark: SparkSession, data_dir: str, rate: int = 2_500, burst: int = 5_000) -> DataFrame:
    return ratelimit.throttle(_lines(spark, data_dir), rate, burst).select(
        "seq", "client_ip", "allowed", "status_if_throttled")


def throttle_vs_recorded(spark: SparkSession, data_dir: str, rate: int = 2_500, burst: int = 5_000) -> DataFrame:
    judged = ratelimit.throttle(_lines(spark, data_dir), rate, burst, carry=("status",))
    return judged.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("allowed")).alias("would_throttle"),
        F.count_if(F.col("status") == 429).alias("recorded_429"),
        F.count_if(~F.col("allowed") & (F.col("status") == 429)).alias("both"))


def sliding_rate_limit(spark: SparkSession, data_dir: str, limit: int = 100, window_s: float = 1.0) -> DataFrame:
    return ratelimit.sliding_rate_limit(_lines(spark, data_dir), limit, int(round(window_s * 1_000_000)))


def fixed_window_rate_limit(spark: SparkSession, data_dir: str, limit: int = 100, window_s: float = 1.0
                            ) -> DataFrame:
    return ratelimit.fixed_window_rate_limit(_lines(spark, data_dir), limit, int(round(window_s * 1_000_000)))


def hot_keys(spark: SparkSession, data_dir: str, multiplier: float = 10.0) -> DataFrame:
    return traffic.hot_keys(read_table(spark, data_dir, "requests"), multiplier)


def salt_hot_keys(spark: SparkSession, data_dir: str, multiplier: float = 10.0) -> DataFrame:
    return traffic.salt_hot_keys(read_table(spark, data_dir, "requests"), multiplier)


def resource_peaks(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    return resources.resource_peaks(read_table(spark, data_dir, "resource_samples"), top)
