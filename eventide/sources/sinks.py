"""Writers that keep the archive, the count table and the log current.

The tables are Parquet folders. Writes are idempotent by construction:

* the archive, the log and dead letters get only rows whose key they do not hold
  yet (``left_anti`` against the table), so a repeated load adds nothing;
* the count table is rewritten from ``old - touched keys + new``, so applying
  the same counts twice gives the same table;
* partitioned stores write each partition folder whole and expire partitions
  by deleting the folders they wrote.

Each write goes to a new folder version that readers switch to afterwards,
so a reader never sees a half-written table and an input is never
overwritten while it is being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.timeutil import DAY_MS, epoch_ms, floor_div
from eventide.operators import log as log_ops
from eventide.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose paths match a pattern with ``*``."""
    fs, p = _fs(spark, pattern)
    return [str(status.getPath().toString()) for status in fs.globStatus(p) or []]


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder once and read it back, for several uses."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LoadFolder:
    """Tables in one folder that grow load by load.

    What a load adds to a table is a folder of its own and holds only rows whose
    key the table lacks. So a load that is repeated, after a crash or not, leaves
    each row there once, and nothing written is ever changed or removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.load = str(uuid.uuid4())

    def table(self, name: str, schema: StructType) -> DataFrame:
        """All rows of a table; none if it was never loaded."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def add(self, name: str, rows: DataFrame, keys: Iterable[str] = (), partition_by: Iterable[str] = (),
            write: Callable[[DataFrame], DataFrameWriter] = lambda rows: rows.write) -> DataFrame:
        """Add the rows whose ``keys`` are new (without keys: all) and return what was added. ``write`` can lay them out."""
        keys, schema = list(keys), rows.schema
        if keys and path_exists(self.spark, f"{self.root}/{name}"):
            rows = rows.join(self.table(name, schema).select(*keys), keys, "left_anti")
        path = f"{self.root}/{name}/load={self.load}"
        write(rows).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)


# --------------------------------------------------------------------------
# Archive: insert if absent
# --------------------------------------------------------------------------

def archive_append(archive: DataFrame, new_rows: DataFrame, evolve: bool = False) -> DataFrame:
    """The archive after appending ``new_rows`` (matched by column name).

    With ``evolve`` columns the archive lacks are added (null for old rows)
    instead of failing.
    """
    if evolve:
        return archive.unionByName(new_rows, allowMissingColumns=True)
    return archive.unionByName(new_rows.select(*archive.columns))


# --------------------------------------------------------------------------
# Count table: replace on key
# --------------------------------------------------------------------------

COUNT_KEYS = ("event_type", "window_start")


def upsert_counts(table: DataFrame, fresh: DataFrame, keys: Iterable[str] = COUNT_KEYS,
                  updated_at: Column | None = None) -> DataFrame:
    """The count table after upserting ``fresh`` counts: a new count replaces the old.

    ``updated_at`` of replaced or inserted rows is the write time, never earlier
    than the row it replaces. Untouched rows are kept as they are.
    """
    keys = list(keys)
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    old = table.select(*keys, F.col("updated_at").alias("_old_updated"))
    stamped = (fresh.select(*keys, "event_count").join(old, keys, "left")
               .withColumn("updated_at", F.greatest(stamp, F.coalesce(F.col("_old_updated"), stamp)))
               .drop("_old_updated"))
    kept = table.join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(stamped.select(*table.columns))


# --------------------------------------------------------------------------
# Partitioned stores with whole-partition expiry
# --------------------------------------------------------------------------

class PartitionedStore:
    """A Parquet folder partitioned by one column, expired partition by partition.

    The store deletes only partition folders it wrote itself.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self._written: set[str] = set()

    def _partition_path(self, value: str) -> str:
        return f"{self.root}/{self.partition_col}={value}"

    def append(self, df: DataFrame) -> None:
        values = [r[0] for r in df.select(self.partition_col).distinct().collect()]
        df.write.mode("append").partitionBy(self.partition_col).parquet(self.root)
        self._written.update(str(v) for v in values)

    def partitions(self) -> list[str]:
        return sorted(self._written)

    def drop_partitions(self, values: Iterable[str]) -> list[str]:
        dropped = []
        for value in values:
            if value in self._written:
                fs, p = _fs(self.spark, self._partition_path(value))
                fs.delete(p, True)
                self._written.discard(value)
                dropped.append(value)
        return dropped

    def replace_partition(self, value: str, rows: DataFrame) -> None:
        """Rewrite one partition with ``rows`` (already filtered). The old rows go once the new ones are in place."""
        staged = f"{self.root}/_staging-{uuid.uuid4().hex[:8]}"
        rows.drop(self.partition_col).write.mode("errorifexists").parquet(staged)
        fs, target = _fs(self.spark, self._partition_path(value))
        _, aside = _fs(self.spark, f"{staged}-old")
        _, fresh = _fs(self.spark, staged)
        if not (fs.rename(target, aside) and fs.rename(fresh, target)):
            raise OSError(f"could not replace partition {value} of {self.root}; its old rows are in {target} or {aside}")
        fs.delete(aside, True)

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(schema)
        if not self._written:
            return reader.parquet(self.root).limit(0) if path_exists(self.spark, self.root) else None
        return reader.parquet(self.root)


def expire_log(spark: SparkSession, event_log: DataFrame, now=None,
               retention_ms: int = log_ops.RETENTION_MS) -> DataFrame:
    """Store the log by UTC day, delete expired days whole, trim the boundary day.

    Returns the stored log after expiry, read back from storage, so expired
    records are gone from disk, not just filtered out. Days are epoch day
    numbers, so the layout does not depend on the session time zone.
    """
    cutoff = log_ops.retention_cutoff(event_log, now, retention_ms)
    row = event_log.select(F.unix_micros(cutoff).alias("c")).limit(1).collect()
    store = PartitionedStore(spark, work_dir(spark, "log-store"), "log_day")
    store.append(event_log.withColumn("log_day", floor_div(epoch_ms(F.col("log_time")), DAY_MS)))
    if row and row[0][0] is not None:
        cutoff_micros = int(row[0][0])
        boundary = (cutoff_micros // 1000) // DAY_MS
        store.drop_partitions([p for p in store.partitions() if int(p) < boundary])
        if str(boundary) in store.partitions():
            day = store.read().filter(F.col("log_day") == boundary)
            store.replace_partition(str(boundary), day.filter(
                F.unix_micros(F.col("log_time")) >= F.lit(cutoff_micros)))
    out = store.read()
    return out.select(*event_log.columns) if out is not None else event_log.limit(0)
