"""Small builders for tests: DataFrames from literal rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from eventide.schemas import TABLES

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts(micros: int) -> dt.datetime:
    """A UTC timestamp from epoch microseconds (naive, as Spark's local-time conversion expects UTC)."""
    return (EPOCH + dt.timedelta(microseconds=micros)).replace(tzinfo=None)


def frame(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
