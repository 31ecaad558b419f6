"""What jobs cost in Python workers: each text is scanned once, and few bytes are held at a time."""

from __future__ import annotations

import pyarrow as pa
import pytest

from eventide.operators import archive, ingest
from eventide.operators import log as log_ops
from eventide.plans import custom_jobs
from eventide.sources.tables import read_table
from tests.helpers import frame, ts


def python_steps(df) -> int:
    """How many steps of the plan send rows to Python workers; each has a worker of its own in every task."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("ArrowEvalPython" in line for line in plan.splitlines())


def test_required_envelopes_are_scanned_once(spark, data_dir):
    assert python_steps(ingest.require_envelope(read_table(spark, data_dir, "requests"))) == 1


def test_payload_profile_scans_bodies_and_payloads_once(spark, data_dir):
    assert python_steps(ingest.payload_profile(read_table(spark, data_dir, "requests"))) == 2


@pytest.mark.parametrize("rows", [log_ops.project_events, archive.first_records])
def test_log_values_are_decoded_once(spark, data_dir, rows):
    assert python_steps(rows(read_table(spark, data_dir, "event_log"))) == 1


def test_a_batch_of_the_archive_stream_is_decoded_once(spark, data_dir):
    log, stored = read_table(spark, data_dir, "event_log"), read_table(spark, data_dir, "raw_events")
    assert python_steps(archive.new_rows(log, stored, probe_rows=10)) == 1


def test_long_bodies_reach_python_in_small_batches(spark, tmp_path):
    # bodies made up for the test, 100 KB each
    rows = [{"seq": k, "received_at": ts(k), "client_ip": "10.0.0.1", "body": "x" * 100_000} for k in range(200)]
    frame(spark, "requests", rows).coalesce(1).write.parquet(str(tmp_path / "requests.parquet"))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    found = read_table(spark, str(tmp_path), "requests").select("body").mapInArrow(sizes, "bytes bigint").collect()
    assert sum(r.bytes for r in found) >= 20_000_000
    assert max(r.bytes for r in found) < 5_000_000


def test_custom_rules_get_small_batches(spark, data_dir):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    custom_jobs.custom_rule(spark, data_dir)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1_000
