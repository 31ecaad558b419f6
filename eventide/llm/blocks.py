"""Comparing the members of groups of any size in blocks that a task can hold.

A small group is one block. The members of a larger one are first compared within random blocks. Most are then joined,
and only those outside the group's largest component meet its other members, so few are copied often, however large the
group is, and no link between components is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.llm.rows import stored


def _block(blocks: Column, division: Column) -> Column:
    return F.pmod(F.xxhash64("node", "key", division), blocks)


def within_blocks(members: DataFrame, divisions: int = 1) -> DataFrame:
    """Give each of ``members`` (node, key: its group, blocks: how many the group is cut into) the block it is in, as ``unit``.

    With more ``divisions``, a group of several blocks is cut anew so many times, which joins its blocks with each other.
    Groups that share members with others need one only.
    """
    times = F.when(F.col("blocks") > 1, divisions).otherwise(1)
    divided = members.select("*", F.explode(F.sequence(F.lit(0), times - 1)).alias("division"))
    return divided.withColumn("unit", F.xxhash64("key", "division", _block(F.col("blocks"), F.col("division")))).drop("division", "key", "blocks")


def across_blocks(members: DataFrame, joined: DataFrame) -> DataFrame | None:
    """What is still to be compared after ``joined`` (node, component) was found within blocks; None if nothing is.

    Returns ``members`` with the units of work that each takes part in, as ``unit``. In a group of several blocks, every
    member outside the largest component meets all members.
    """
    large = members.filter("blocks > 1").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = large.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("size"), F.sum("size").alias("n"))
    large = stored(large.join(bounded_broadcast(parts.filter("size < n")), "key"), "large-groups")
    if large.isEmpty():
        return None
    outside = F.ceil(F.col("blocks") * (F.col("n") - F.col("size")) / F.col("n"))  # blocks of the members outside
    left = large.filter("component != main").withColumns({"i": _block(outside, F.lit(-1)), "j": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    right = large.withColumns({"i": F.explode(F.sequence(F.lit(0), outside - 1)), "j": _block(F.col("blocks"), F.lit(-2))})
    work = left.unionByName(right).withColumn("unit", F.xxhash64("key", "i", "j"))
    return work.drop("i", "j", "key", "blocks", "component", "main", "size", "n")
