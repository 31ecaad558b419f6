"""Stored tables laid out for the way they are read: by id, by type and time, by day, and through the catalog."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.timeutil import DAY_MS, floor_div
from eventide.schemas import TABLES
from eventide.sources.sinks import COUNT_KEYS, list_matching, staged, upsert_counts

LOOKUP_IDS = 1_000  # ids that are looked up by value; more are joined


def bloom_filters(*columns: str) -> dict[str, str]:
    """Parquet options that add a Bloom filter on each column to every row group, as large as its values need."""
    return {"parquet.bloom.filter.adaptive.enabled": "true", **{f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}}


def clustered(rows: DataFrame, by: Sequence[str], ids: Sequence[str], row_group_bytes: int = 32 << 20) -> DataFrameWriter:
    """A writer whose files and row groups hold narrow ranges of ``by``, with Bloom filters on ``ids``.

    Filters on ``by`` skip row groups by their smallest and largest values, lookups of ``ids`` by the Bloom filters.
    """
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    return ordered.write.options(**bloom_filters(*ids), **{"parquet.block.size": str(row_group_bytes)})


class SeenIds:
    """An index of the event ids seen so far, in buckets that are sorted by id and have Bloom filters.

    A lookup of few ids reads only the buckets, row groups and pages that can hold them. Many ids are joined bucket by
    bucket, so that the index is never shuffled. ``buckets`` is fixed for the life of a folder; :meth:`rewritten` makes a
    new index with another number, and one file in each bucket however many loads there were.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"seen_ids_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        options = ", ".join(f"'{k}' = '{v}'" for k, v in bloom_filters("event_id").items())
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (event_id STRING) USING parquet OPTIONS ({options}) "
                  f"CLUSTERED BY (event_id) SORTED BY (event_id) INTO {buckets} BUCKETS LOCATION '{location}'")
        spark.catalog.refreshTable(self.name)

    def ids(self) -> DataFrame:
        return self.spark.table(self.name)

    def held(self, ids: DataFrame) -> DataFrame:
        """Those of ``ids`` (event_id) that the index holds, each once."""
        asked = ids.select("event_id").filter("event_id IS NOT NULL").distinct()
        few = [r.event_id for r in asked.limit(LOOKUP_IDS + 1).collect()]
        if len(few) <= LOOKUP_IDS:
            return self.ids().filter(F.col("event_id").isin(few)).distinct()
        return self.ids().join(asked.repartition(self.buckets, "event_id").hint("merge"), "event_id", "left_semi").distinct()

    def add(self, ids: DataFrame) -> None:
        """Add the ids that the index lacks. A repeated load adds nothing."""
        new = ids.select("event_id").filter("event_id IS NOT NULL").distinct()
        new = new.join(self.held(new), "event_id", "left_anti")
        new.repartition(self.buckets, "event_id").write.insertInto(self.name)

    def rewritten(self, path: str, buckets: int) -> SeenIds:
        """The same ids as a new index in ``path``."""
        index = SeenIds(self.spark, path, buckets)
        index.add(self.ids())
        return index


def seen_ids(spark: SparkSession, path: str, history: DataFrame, buckets: int = 64) -> SeenIds:
    """The index in ``path``; one that holds no id yet is first filled with those of ``history``."""
    index = SeenIds(spark, path, buckets)
    if index.ids().isEmpty():
        index.add(history)
    return index


class CountTable:
    """The count table in a folder, by UTC day. An upsert writes the days that it changes and no others.

    Each upsert is a numbered folder of whole days, and of a day the newest one holds. Folders count once their write is
    complete, so readers see all of an upsert or nothing, and nothing written is ever changed or removed. Days that lie
    ``SLOTS`` days apart share a partition, so that odd times can't make partitions without end.
    """

    SLOTS = 4096  # about eleven years

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema: StructType = TABLES["enriched_counts"]

    def _loads(self) -> list[int]:
        return sorted(int(p.split("/load=")[1].split("/")[0]) for p in list_matching(self.spark, f"{self.root}/load=*/_SUCCESS"))

    def is_new(self) -> bool:
        return not self._loads()

    def _folders(self) -> list[str]:
        newest: dict[str, str] = {}
        for load in self._loads():
            for path in list_matching(self.spark, f"{self.root}/load={load:08d}/slot=*"):
                newest[path.rsplit("slot=", 1)[1]] = path
        return [newest[slot] for slot in sorted(newest)]

    def _with_slot(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", F.pmod(floor_div(F.col("window_start"), DAY_MS), F.lit(self.SLOTS)).cast("int"))

    def read(self) -> DataFrame:
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def upsert(self, fresh: DataFrame) -> None:
        """Replace or add the counts of ``fresh`` (event_type, window_start, event_count) that differ from the stored ones.

        Rows get the write time; only the first ones of a new table keep an updated_at that they bring. Without a difference
        nothing is written. Two upserts at once can't take the same number: the later one fails and can be repeated.
        """
        table, keys = self.read(), list(COUNT_KEYS)
        same = table.select(*keys, "event_count")
        changed = staged(fresh.join(same, [*keys, "event_count"], "left_anti"), "changed-counts")
        slots = [r.slot for r in self._with_slot(changed).select("slot").distinct().collect()]
        if not slots:
            return
        touched = self._with_slot(table).filter(F.col("slot").isin(slots)).drop("slot")
        if "updated_at" in fresh.columns and self.is_new():
            rows = changed.select(*self.schema.names)
        else:
            rows = upsert_counts(touched, changed)
        number = max(self._loads(), default=-1) + 1
        self._with_slot(rows).repartition("slot").write.partitionBy("slot").parquet(f"{self.root}/load={number:08d}")


def append_by_name(spark: SparkSession, table: str, rows: DataFrame, path: str | None = None) -> None:
    """Append rows to a catalog table, matching columns by name.

    An absent table is created, in ``path`` if given. Columns that it lacks are added, null for the rows it has; columns
    that the rows lack are null in them.
    """
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=rows.schema)
    held = {c.lower() for c in spark.table(table).columns}
    missing = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in held]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    given = {c.lower() for c in rows.columns}
    columns = [F.col(f.name) if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(table).schema]
    rows.select(*columns).write.insertInto(table)


def new_table_name(purpose: str) -> str:
    """A table name that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
