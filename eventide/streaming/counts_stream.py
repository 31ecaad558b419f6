"""The counting half of a stream job: rows that passed all steps -> zero-grace window counts.

:class:`eventide.streaming.pipeline_stream.PipelineStream` hands over each micro-batch.
Per micro-batch, in log order:

* the clock of each event type starts at its value after the previous batches
  (a seed row per type carries it in) and runs over the batch as in the batch
  job, so lateness is judged record by record, not per batch; each batch
  writes the clocks of all types, so the next batch reads only that one;
* late rows are dropped and counted in a late report;
* the counts of the batch's windows are added to the running totals of the
  windows still open (a cumulative table, so no batch re-reads older counts),
  and the new totals replace the old ones in the count table (upsert);
* windows the batch closes are emitted once with their final counts;
* each changed window is published as a framed count record (update output).

All state (clocks, partial counts, open windows, count table changes, late
reports and published updates) lives in per-batch tables (clocks and open
windows are cumulative, so only the newest batch is read back). The count table
is merge-on-read: a batch appends only the rows it changes, and a reader keeps
each window's row from the newest batch that wrote it under the job's folder, written
once per batch, so a replayed batch or a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.joins import DEFAULT_BROADCAST_ROWS, probe
from eventide.operators import log as log_ops
from eventide.operators import windows
from eventide.streaming.common import BatchTable

SEED_TIME = dt.datetime(1900, 1, 1)
KEYS = ["event_type", "window_start"]


class CountsStream:
    def __init__(self, spark: SparkSession, out_root: str, count_table: DataFrame | None = None, minutes: int = 1):
        self.spark = spark
        self.minutes = minutes
        self.clocks = BatchTable(spark, f"{out_root}/clocks")
        self.partials = BatchTable(spark, f"{out_root}/partials")
        self.late = BatchTable(spark, f"{out_root}/late")
        self.updates = BatchTable(spark, f"{out_root}/updates")
        self.changes = BatchTable(spark, f"{out_root}/count_changes")
        self.snapshots = BatchTable(spark, f"{out_root}/count_snapshots")
        self.closed = BatchTable(spark, f"{out_root}/closed")
        self.open = BatchTable(spark, f"{out_root}/open")
        self.base_table = count_table

    def _seeds(self, batch_id: int) -> DataFrame | None:
        prior = self.clocks.latest(before=batch_id)
        if prior is None:
            return None
        return prior.groupBy("event_type").agg(F.max("clock").alias("occurred_at")).select(
            F.lit(SEED_TIME).cast("timestamp").alias("log_time"), F.lit(-1).alias("partition"),
            F.lit(-1).cast("bigint").alias("offset"), "event_type", "occurred_at", F.lit(True).alias("_seed"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.changes.has_batch(batch_id):
            return
        rows = batch.select("log_time", "partition", "offset", "event_type", "occurred_at",
                            F.lit(False).alias("_seed"))
        seeds = self._seeds(batch_id)
        if seeds is not None:
            rows = rows.unionByName(seeds)
        marked = windows.mark_late(rows, self.minutes).persist()
        try:
            real = marked.filter(~F.col("_seed"))
            self.clocks.write(rows.groupBy("event_type").agg(F.max("occurred_at").alias("clock")), batch_id)
            self.late.write(real.filter("late").groupBy("event_type").agg(F.count(F.lit(1)).alias("late_events")),
                            batch_id)
            counted = windows.counted_windows(real)
            self.partials.write(counted, batch_id)
            running = self._running(counted, batch_id).persist()
            try:
                totals = running.join(counted.select(*KEYS), KEYS, "left_semi")
                self.updates.write(log_ops.count_records(totals), batch_id)
                closes = windows.closing_rows(real, running, self.minutes).persist()
                try:
                    self.closed.write(running.join(closes, KEYS).select(
                        *KEYS, "event_count", F.col("closed_by.partition").alias("closed_by_partition"),
                        F.col("closed_by.offset").alias("closed_by_offset")), batch_id)
                    self.open.write(running.join(closes.select(*KEYS), KEYS, "left_anti"), batch_id)
                finally:
                    closes.unpersist()
                self.changes.write(self._changed_rows(totals, batch_id), batch_id)
            finally:
                running.unpersist()
        finally:
            marked.unpersist()

    def _running(self, counted: DataFrame, batch_id: int) -> DataFrame:
        """Totals of the windows still open after this batch's counts, before any closes.

        With zero grace a closed window never gets another count (its later rows
        are late), so the open windows after the previous batch plus this batch's
        counts hold every running total that can still change.
        """
        previous = self.open.latest(before=batch_id)
        parts = counted if previous is None else counted.unionByName(previous.select(*KEYS, "event_count"))
        return parts.groupBy(*KEYS).agg(F.sum("event_count").cast("bigint").alias("event_count"))

    def final_counts(self, end_of_input: bool = True) -> DataFrame | None:
        """Windows emitted once closed; at the end of input the open ones follow with nulls."""
        closed = self.closed.read()
        totals = self.window_counts()
        if totals is None:
            return None
        closed = closed.drop("batch_id") if closed is not None else None
        if not end_of_input:
            return closed
        keys = ["event_type", "window_start"]
        still_open = totals if closed is None else totals.join(closed.select(*keys), keys, "left_anti")
        tail = still_open.select(*keys, "event_count", F.lit(None).cast("int").alias("closed_by_partition"),
                                 F.lit(None).cast("bigint").alias("closed_by_offset"))
        return tail if closed is None else closed.unionByName(tail)

    def _stored(self, before: int | None = None) -> DataFrame | None:
        """The newest snapshot (or the base rows, version -1) and the changed rows written after it.

        Rows carry the batch that wrote them (a snapshot's rows carry the batch it
        was taken at), so the newest version of a window is the one to keep.
        """
        ids = [i for i in self.snapshots.batch_ids() if before is None or i < before]
        parts = []
        if ids:
            since = ids[-1]
            parts.append(self.snapshots.latest(before=since + 1)
                         .select(*KEYS, "event_count", "updated_at", F.lit(since).cast("bigint").alias("batch_id")))
        else:
            since = -1
            if self.base_table is not None:
                parts.append(self.base_table.select(*KEYS, "event_count", "updated_at",
                                                    F.lit(-1).cast("bigint").alias("batch_id")))
        changes = self.changes.read(before=before)
        if changes is not None:
            parts.append(changes.filter(F.col("batch_id") > since)
                         .select(*KEYS, "event_count", "updated_at", F.col("batch_id").cast("bigint")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self) -> bool:
        """Write the merged count table as a snapshot at the newest batch; returns whether it wrote.

        Later reads and upserts start from the snapshot and only the changes after
        it, so the cost of reading the table stops growing with the number of
        batches. Run it between micro-batches (e.g. after a stream run); a snapshot
        that already exists for that batch is left as it is.
        """
        done = self.changes.batch_ids()
        if not done:
            return False
        table = self.count_table()
        return self.snapshots.write(table, done[-1]) if table is not None else False

    def _changed_rows(self, totals: DataFrame, batch_id: int) -> DataFrame:
        """This batch's upserts: new totals stamped no earlier than the rows they replace.

        The touched windows are at most the batch's windows; when their count
        proves them small they are broadcast to find the replaced rows with a
        map-side scan of the stored versions.
        """
        stamp = F.current_timestamp()
        fresh = totals.select(*KEYS, "event_count")
        stored = self._stored(before=batch_id)
        if stored is None:
            return fresh.withColumn("updated_at", stamp)
        small = fresh.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
        old = (probe(stored, fresh.select(*KEYS), small)
               .groupBy(*KEYS).agg(F.max("updated_at").alias("_old_updated")))
        return (fresh.join(old, KEYS, "left")
                .withColumn("updated_at", F.greatest(stamp, F.coalesce(F.col("_old_updated"), stamp)))
                .drop("_old_updated"))

    def count_table(self) -> DataFrame | None:
        """The count table: per window, the row of the newest version that wrote it (merge on read)."""
        stored = self._stored()
        if stored is None:
            return None
        newest = stored.groupBy(*KEYS).agg(F.max_by(F.struct("event_count", "updated_at"), "batch_id").alias("_r"))
        return newest.select(*KEYS, "_r.event_count", "_r.updated_at")

    def window_counts(self) -> DataFrame | None:
        partials = self.partials.read()
        if partials is None:
            return None
        return partials.groupBy("event_type", "window_start").agg(
            F.sum("event_count").cast("bigint").alias("event_count"))

    def late_report(self) -> DataFrame | None:
        late = self.late.read()
        return None if late is None else late.groupBy("event_type").agg(
            F.sum("late_events").cast("bigint").alias("late_events"))
