"""A declared pipeline run continuously: its steps in order, each with its own state, then windowed counts.

The event log is read as a stream of files in log order. Every micro-batch passes the steps in turn. A step with state
goes through the batch's rows in log order, beginning with the states that earlier batches left for their keys. What it
passes on and the states it changed are written as one table per batch, and so are the counts, clocks and open windows
(:mod:`eventide.streaming.counts_stream`). A batch that runs again after a failure finds what it had written and goes on
from there. So neither the split into batches nor a stop at any point changes the result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.joins import bounded_broadcast
from eventide.operators import log as log_ops
from eventide.operators import windows
from eventide.plans.pipeline import KeyedStep, Pipeline
from eventide.sources.tables import read_table_stream
from eventide.streaming.common import BatchTable, run_until_done
from eventide.streaming.counts_stream import CountsStream

SNAPSHOT_EVERY = 20  # batches after which the states of all keys are written together, so that few files are read back


class StepLog:
    """A step with state on a stream: the rows it passed on and the states it left, batch by batch.

    Keys whose last record is older than the log keeps its records are forgotten when states are written together.
    """

    def __init__(self, spark: SparkSession, root: str, step: KeyedStep, config: Mapping):
        self.spark, self.root, self.step, self.config = spark, root, step, config
        self.snapshots = BatchTable(spark, f"{root}/states")

    def _table(self, rows: DataFrame) -> BatchTable:
        """The batches written so far: rows as they were passed on (kind ``row``), and states (kind ``state``)."""
        fields = [T.StructField(f.name, f.dataType) for f in rows.schema]  # a state has nulls in the other columns
        more = [T.StructField("state", T.BinaryType()), T.StructField("kind", T.StringType())]
        return BatchTable(self.spark, f"{self.root}/batches", T.StructType([*fields, *more]))

    def apply(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch that the step passes on."""
        table = self._table(rows)
        if not table.has_batch(batch_id):
            table.write(self._folded(rows, table, batch_id), batch_id, ("kind",))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0 and not self.snapshots.has_batch(batch_id):
            states = self._states(table, batch_id + 1)
            newest = states.select(F.max("log_time")).scalar()
            self.snapshots.write(states.filter(F.col("log_time") >= newest - F.expr(f"INTERVAL '{log_ops.RETENTION_MS // 1000}' SECOND")), batch_id)
        return table.batch(batch_id).filter("kind = 'row'").select(*rows.columns)

    def passed_on(self, like: DataFrame) -> DataFrame:
        """All rows passed on so far, with the columns of ``like``."""
        return self._table(like).read().filter("kind = 'row'").select(*like.columns)

    def _states(self, table: BatchTable, before: int, keys: DataFrame | None = None) -> DataFrame | None:
        """The newest state of each key that batches before ``before`` left; of all ``keys`` only, if given."""
        key = self.step.key
        whole = [i for i in self.snapshots.batch_ids() if i < before]
        parts = []
        if whole:
            parts.append(self.snapshots.batch(whole[-1]).withColumn("batch_id", F.lit(whole[-1]).cast("bigint")))
        later = table.read(before=before)
        if later is not None:
            later = later.filter((F.col("kind") == "state") & (F.col("batch_id") > (whole[-1] if whole else -1)))
            parts.append(later.select(key, "log_time", "state", "batch_id"))
        if not parts:
            return None
        states = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if keys is not None:
            states = states.join(bounded_broadcast(keys), states[key].eqNullSafe(keys["_key"]), "left_semi")
        newest = states.groupBy(key).agg(F.max_by(F.struct("log_time", "state"), "batch_id").alias("newest"))
        return newest.select(key, "newest.log_time", "newest.state")

    def _folded(self, rows: DataFrame, table: BatchTable, batch_id: int) -> DataFrame:
        """The batch's rows that are passed on and the states it changes, from one pass in log order for each key.

        A key's state comes before its rows. Rows stream through sorted partitions and are never gathered.
        """
        key, fn, config = self.step.key, self.step.fn, self.config
        work = rows.withColumn("state", F.lit(None).cast("binary"))
        states = self._states(table, batch_id, rows.select(F.col(key).alias("_key")).distinct())
        if states is not None:
            work = work.unionByName(states, allowMissingColumns=True)

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, state, saved, last = object(), None, None, None

            def changed() -> list[dict]:
                now = None if state is None and saved is None else pickle.dumps(state)
                return [] if now == saved else [{key: current, "log_time": last, "state": now, "kind": "state"}]

            schema = None
            for batch in batches:
                schema = schema or pa.schema([*batch.schema, pa.field("kind", pa.string())])
                out: list[dict] = []
                for row in batch.to_pylist():
                    if row[key] != current:
                        out += changed()
                        current, state, saved = row[key], None, None
                    if row["state"] is not None:
                        saved = row["state"]
                        state = pickle.loads(saved)
                        continue
                    del row["state"]
                    last = row["log_time"]
                    state, passed = fn(state, row, config)
                    if passed is not None:
                        out.append({**passed, "kind": "row"})
                yield pa.RecordBatch.from_pylist(out, schema)
            if schema is not None:
                yield pa.RecordBatch.from_pylist(changed(), schema)

        ordered = work.repartition(key).sortWithinPartitions(key, F.col("state").isNull(), *log_ops.LOG_ORDER)
        return ordered.mapInArrow(fold, table.schema)


class PipelineStream:
    """A :class:`~eventide.plans.pipeline.Pipeline` over a stream of log records, with all its state under ``root``.

    Open it again on the same ``root``, with the same pipeline, to continue. An unknown step name raises here, before
    anything is read or written. Steps without state must judge each row by itself.
    """

    def __init__(self, spark: SparkSession, pipeline: Pipeline, root: str, count_table: DataFrame | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.group = windows.group_column(pipeline.group_by)
        self.steps = [StepLog(spark, f"{self.root}/step-{k}", fn, config) if isinstance(fn, KeyedStep) else (fn, config)
                      for k, (fn, config) in enumerate(pipeline.resolved_steps())]
        self.counting = CountsStream(spark, f"{self.root}/counts", count_table, pipeline.minutes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take one micro-batch of log records through the steps and into the counts."""
        rows = log_ops.project_events(batch)
        for step in self.steps:
            rows = step.apply(rows, batch_id) if isinstance(step, StepLog) else step[0](rows, step[1])
        narrow = rows.select("log_time", "partition", "offset", F.col(self.group).alias("event_type"), "occurred_at")
        self.counting.process(narrow, batch_id)

    def run(self, source: str) -> PipelineStream:
        """Process all records that the folder ``source`` holds and that were not processed yet."""
        query = (read_table_stream(self.spark, source, "event_log").writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        run_until_done(query)
        return self

    def counts(self) -> DataFrame:
        """The counts so far: group_value, window_start and event_count."""
        return self.counting.window_counts().withColumnRenamed("event_type", "group_value")

    def published(self) -> DataFrame:
        """The last record published for each window, with the count in it."""
        record = F.struct("event_count", "topic", "key", "value")
        last = self.counting.updates.read().groupBy("event_type", "window_start").agg(F.max_by(record, "batch_id").alias("last"))
        return last.select("event_type", "window_start", "last.*")
