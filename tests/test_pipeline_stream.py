"""Declared pipelines give the same counts over a batch and over a stream, however it is split and stopped.

The log records are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.operators import log as log_ops
from eventide.plans.pipeline import KeyedStep, Pipeline, Step, UnknownStepError, default_steps
from eventide.schemas import TABLES
from eventide.session import work_dir
from eventide.streaming import pipeline_stream
from eventide.streaming.pipeline_stream import PipelineStream
from tests.helpers import ts

HOUR = 3_600_000


def every_other(state, row, config):
    """Pass on every second record of a type, counted over all batches."""
    seen = (state or 0) + 1
    return seen, (row if seen % config.get("each", 2) == 0 else None)


def upper_type(events, config):
    return events.withColumn("event_type", F.upper("event_type"))


STEPS = default_steps().register("everyOther", KeyedStep("event_type", every_other)).register("upperType", upper_type)
PIPELINES = [
    Pipeline([Step("dedup")]),
    Pipeline(["upperType", Step("everyOther", {"each": 3}), Step("dedup", {"retentionMs": 2 * HOUR}), Step("filterByType", {"allowedTypes": ["A", "B"]})],
             "eventType", 5, STEPS),
    Pipeline(["everyOther", "everyOther"], "eventId", 60, STEPS),
    Pipeline([], "payload", 1),
]


def log(spark):
    rng = random.Random(2)
    rows = [("events.raw", k % 3, k // 3, ts(k * 300_000_000), f"id{rng.randrange(60)}", rng.choice("abc"), k * 300_000 - rng.choice([0, 0, 0, 2, 30]) * HOUR, rng.choice("xy")) for k in range(400)]
    made = spark.createDataFrame(rows, "topic string, partition int, offset long, log_time timestamp, event_id string, event_type string, occurred_at long, payload string")
    value = avro.encode_raw_event(*(F.col(c) for c in ("event_id", "event_type", "occurred_at", "payload")))
    framed = made.select("topic", "partition", "offset", "log_time", F.encode("event_id", "UTF-8").alias("key"), value.alias("value"))
    return framed.withColumn("headers", F.lit(None).cast(TABLES["event_log"]["headers"].dataType)).select(*TABLES["event_log"].names)


def rows(df):
    return Counter(tuple(r) for r in df.select("group_value", "window_start", "event_count").collect())


@pytest.mark.parametrize(("pipeline", "cuts"), zip(PIPELINES, ([150], [7, 200], [60, 390], []), strict=True))
def test_stream_equals_batch_for_every_split(spark, pipeline, cuts, monkeypatch):
    monkeypatch.setattr(pipeline_stream, "SNAPSHOT_EVERY", 2)
    records, root = log(spark), work_dir(spark, "pipeline-test")
    place = F.col("offset") * 3 + F.col("partition")
    for low, high in zip([0, *cuts], [*cuts, 400], strict=True):
        records.filter((place >= low) & (place < high)).write.mode("append").parquet(f"{root}/source")
        job = PipelineStream(spark, pipeline, f"{root}/job").run(f"{root}/source")
    assert rows(job.counts()) == rows(pipeline.counts(log_ops.project_events(records)))


def test_a_batch_that_runs_again_changes_nothing(spark):
    records, root = log(spark), work_dir(spark, "pipeline-test")
    job = PipelineStream(spark, PIPELINES[0], root)
    job.steps[0].apply(log_ops.project_events(records), 0)  # stopped before the counts were written
    for _ in range(2):
        job.process(records, 0)
    assert rows(job.counts()) == rows(PIPELINES[0].counts(log_ops.project_events(records)))


def test_an_unknown_step_raises_before_any_output(spark):
    with pytest.raises(UnknownStepError, match="nosuchstep"):
        PipelineStream(spark, Pipeline(["dedup", "nosuchstep"]), "/nowhere")
