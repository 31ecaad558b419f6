"""Helpers that number and join rows without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_dir

# Keys that hold more than 1 / HEAVY_KEYS of all rows are joined by broadcast; there are at most HEAVY_KEYS of them.
HEAVY_KEYS = 10_000

# Texts and shingle sets take kilobytes a row, so fewer rows than Spark's default go to Python at once.
ROWS_AT_ONCE = 1_000
BYTES_AT_ONCE = 4 << 20


def text_session(spark: SparkSession) -> None:
    """Bound the memory that texts take on their way to Python and back, for the jobs that follow in a session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)


def ranked(rows: DataFrame, by: str, order: Sequence[str], out: str, slices: int = 256) -> DataFrame:
    """Number the rows of each value of ``by`` from 0 without gaps.

    Each group is cut into ``slices`` parts by a hash of the ``order`` columns; rows are numbered within a part,
    and the parts' counts, at most ``slices`` for a group, say where each part begins. Rows equal in ``order``
    are numbered in any order. ``by`` must not be null.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")
    rows = rows.withColumn("_part", part)
    counts = rows.groupBy(by, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(by, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(by, "_part").orderBy(*order))
    return (rows.join(counts, [by, "_part"]).withColumn(out, (F.col("_before") + within - 1).cast("long"))
            .drop("_part", "_before"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to the one row of ``groups`` for its key, where ``size`` counts the rows of the key.

    A key with more than 1 / HEAVY_KEYS of all rows would make one long task. There are at most HEAVY_KEYS such
    keys, so they are broadcast and joined where their rows lie; the others are joined by a shuffle.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    if total <= HEAVY_KEYS:
        return rows.join(groups, key)
    heavy = F.broadcast(groups.filter(F.col(size) * HEAVY_KEYS > total))
    light = groups.filter(F.col(size) * HEAVY_KEYS <= total)
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back: a lineage cut that any executor can read."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
