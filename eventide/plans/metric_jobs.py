"""Dashboard jobs over scraped metric samples and exported spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import metrics, traces
from eventide.session import work_dir
from eventide.sources import sinks
from eventide.sources.tables import read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spans")


def counter_rate(spark: SparkSession, data_dir: str, metric: str = metrics.REQUESTS_TOTAL) -> DataFrame:
    return metrics.counter_rate(_samples(spark, data_dir), metric)


def rate_by_label(spark: SparkSession, data_dir: str, label: str = "entrypoint") -> DataFrame:
    return metrics.rate_by_label(_samples(spark, data_dir), label)


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_requests(_samples(spark, data_dir))


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.histogram_quantiles(_samples(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.success_rate(_samples(spark, data_dir))


def bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.bandwidth(_samples(spark, data_dir))


def avg_payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_payload_size(_samples(spark, data_dir))


def gauge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gauge_totals(_samples(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_summary(_samples(spark, data_dir))


def merge_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.merge_region_counts(_samples(spark, data_dir))


def trace_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.trace_waterfall(_spans(spark, data_dir))


def trace_search(spark: SparkSession, data_dir: str, service: str | None = None) -> DataFrame:
    return traces.trace_search(_spans(spark, data_dir), service)


def tail_sample(spark: SparkSession, data_dir: str, slow_ms: float = 1_000.0, fraction: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """The traces that tail sampling keeps. All their spans go to the table ``sampled_spans`` in ``out_dir``, each once."""
    spans = _spans(spark, data_dir)
    kept = sinks.staged(traces.tail_sample(spans, slow_ms, fraction), "kept-traces")
    out = sinks.LoadFolder(spark, out_dir or work_dir(spark, "trace-sample"))
    out.add("sampled_spans", traces.sampled_spans(spans, kept), ["trace_id", "span_id"])
    return kept


def trace_sample_spans(spark: SparkSession, data_dir: str, slow_ms: float = 1_000.0,
                       fraction: float = 0.05) -> DataFrame:
    """Every span of the traces tail sampling keeps, so the kept traces can be stored or drawn whole."""
    spans = _spans(spark, data_dir)
    return traces.sampled_spans(spans, traces.tail_sample(spans, slow_ms, fraction))


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.stage_latency(_spans(spark, data_dir))


def orphan_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.orphan_spans(_spans(spark, data_dir))


def ingest_latency_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ingest service spends its time, from gate to dedup."""
    return traces.ingest_latency_by_rule(_spans(spark, data_dir))
