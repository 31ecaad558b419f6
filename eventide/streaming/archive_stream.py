"""Continuous archive load: raw-topic records -> one archive row per new event id.

Per micro-batch: decode the raw topic, take each id's first record in log
order, drop ids the archive or an earlier batch already holds, stamp the load
time and append the batch. The batch's ids are broadcast (after a size check)
to probe the archive map-side, so a batch does not shuffle the whole archive. Appends go through :class:`BatchTable`, so a
replayed batch or a restart from the checkpoint never adds a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.joins import DEFAULT_BROADCAST_ROWS
from eventide.operators import archive as arch
from eventide.sources.tables import read_table_stream
from eventide.streaming.common import BatchTable, run_until_done


class ArchiveStream:
    def __init__(self, spark: SparkSession, archive: DataFrame, out_root: str,
                 probe_rows: int = DEFAULT_BROADCAST_ROWS):
        self.spark = spark
        self.archive = archive
        self.probe_rows = probe_rows
        self.added = BatchTable(spark, f"{out_root}/added")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.added.has_batch(batch_id):
            return
        known = self.archive.select("event_id")
        prior = self.added.read(before=batch_id)
        if prior is not None:
            known = known.unionByName(prior.select("event_id"))
        batch = batch.persist()
        try:
            fresh = arch.new_rows(batch, known, created_at=F.current_timestamp(),
                                  probe_rows=self.probe_rows).select(*arch.ARCHIVE_COLUMNS)
            self.added.write(fresh, batch_id)
        finally:
            batch.unpersist()

    def start(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None):
        stream = read_table_stream(self.spark, source, "event_log", max_files_per_trigger)
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start())

    def table(self) -> DataFrame:
        added = self.added.read()
        base = self.archive.select(*arch.ARCHIVE_COLUMNS)
        return base if added is None else base.unionByName(added.select(*arch.ARCHIVE_COLUMNS))


def run_archive_stream(spark: SparkSession, source: str, archive: DataFrame, out_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    job = ArchiveStream(spark, archive, out_root)
    run_until_done(job.start(source, checkpoint, max_files_per_trigger))
    return job.table()
