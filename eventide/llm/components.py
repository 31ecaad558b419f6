"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.llm.rows import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a partition as (node, smallest node joined with it), found by union-find."""
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = [x for x in parent if parent[x] != x]
    for at in range(0, len(nodes), 100_000):
        part = nodes[at : at + 100_000]
        yield pa.record_batch([pa.array(part, pa.binary()), pa.array([root(x) for x in part], pa.binary())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: binary) but each component's smallest, which names it.

    Each partition is first reduced by union-find, so that a group of many links shrinks to one for each node. Then
    every node gives its smallest neighbour to its other smaller neighbours and follows its own one step further,
    which halves the paths, until each node has one neighbour and that one has none. In a large group many nodes share their
    smallest neighbour; the few of these that have a smaller one themselves are looked up where the nodes lie.
    """
    links = stored(links.select("a", "b").mapInArrow(_forest, "a binary, b binary"), "links")
    while True:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        up = least.select(F.col("a").alias("m"), F.col("m").alias("top")).join(least.select("m").distinct(), "m", "left_semi")
        jumped = least.join(bounded_broadcast(up), "m", "left").select("a", F.coalesce("top", "m").alias("b"), F.col("top").isNotNull().alias("moved"))
        others = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"), F.lit(True).alias("moved"))
        step = stored(jumped.union(others).groupBy("a", "b").agg(F.max("moved").alias("moved")), "links")
        links = step.select("a", "b")
        if step.filter("moved").isEmpty():
            return links.toDF("node", "component")
