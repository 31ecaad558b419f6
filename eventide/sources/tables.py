"""Readers for the landed tables.

Each table is one Parquet dataset under a data folder (``<folder>/<name>.parquet``).
Reads use the fixed schemas in :mod:`eventide.schemas`; Catalyst prunes columns
and pushes filters into the Parquet scan from whatever the job selects later.
Reading a table also bounds the batches that the session sends to Python, since
its texts may be long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLES
from eventide.session import bound_batches


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    bound_batches(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``."""
    bound_batches(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")
