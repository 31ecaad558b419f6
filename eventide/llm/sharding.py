"""Weighted rendezvous hashing of documents over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import ranked


def _draw(key: str, shard: int, weight: float) -> Column:
    """An exponential draw for a key and a shard, fixed by both; the shard with the smallest one gets the key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key. Shards get keys in proportion to their weights.

    Only the key and the weights count. A further shard takes keys from all others and moves none between them.
    """
    return F.array_min(F.array(*(_draw(key, k, w) for k, w in enumerate(weights))))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard`` is the shard with one more shard of
    mean weight. Null keys are one key; rows that repeat a key share its shard and have slots of their own. Columns of
    ``docs`` with these names are replaced.
    """
    more = [*weights, sum(weights) / len(weights)]
    docs = docs.drop(*({"shard", "slot", "grown_shard"} - {key}))
    placed = docs.withColumns({"shard": shard_of(key, weights), "grown_shard": shard_of(key, more)})
    return ranked(placed, "shard", [key], "slot").select(*docs.columns, "shard", "slot", "grown_shard")


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 16) -> None:
    """Write rows with a ``shard`` to one folder for each shard, split over several files in slot order."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    (sharded.repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
