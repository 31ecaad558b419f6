"""Percentiles of groups of any size: exact (linear interpolation between closest ranks) and approximate.

``summarised`` gives exact ones by rank selection. Values are first counted in narrow ranges, which every task does for
its own rows. The counts say which range holds each wanted rank, and only the values of these ranges are put in order.
So no task holds a group's values. ``approx`` is ``percentile_approx``: a mergeable sketch of bounded size whose answers
are observed values within ``1 / accuracy`` of the requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.session import materialize

RANGES_PER_FOLD = 4096  # ranges in which a value grows by the factor e


def approx(values: Column, qs: Sequence[float], accuracy: int = 10_000) -> Column:
    return F.percentile_approx(values, list(qs), accuracy)


def _range(value: Column) -> Column:
    """The number of the range that holds a value; it never falls as the value grows. NaN is the largest value."""
    place = F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES_PER_FOLD)
    return F.when(F.isnan(value), F.lit(2**62)).otherwise(place)


def summarised(rows: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], *aggregates: Column) -> DataFrame:
    """Group ``rows`` by ``keys`` with ``aggregates`` and ``_q``, the percentiles ``qs`` of the column ``value``.

    The percentile q of n values is that at rank (n - 1) * q, from 0, interpolated between its neighbours. Nulls don't count;
    ``_q`` is null for a group without values. Keys may be null.
    """
    group = F.struct(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keys)))
    values = rows.select(group.alias("_g"), F.col(value).cast("double").alias("v")).filter("v is not null").withColumn("r", _range(F.col("v")))

    counted = values.groupBy("_g", "r").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    in_order = Window.partitionBy("_g").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy("_g"))
    placed = counted.withColumns({"before": F.coalesce(F.sum("n").over(in_order), F.lit(0)), "last": total - 1})
    ranks = F.array_distinct(F.array(*(f(F.col("last") * F.lit(q)) for q in qs for f in (F.floor, F.ceil))))
    wanted = placed.withColumn("ranks", F.filter(ranks, lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("n")))).filter("size(ranks) > 0")
    wanted = materialize(wanted)  # a few rows for each group, used three times

    mixed = wanted.filter("low < high").select("_g", "r", "before", "ranks")
    inside = values.join(bounded_broadcast(mixed), ["_g", "r"]).groupBy("_g", "r", "before", "ranks", "v").agg(F.count("*").alias("n"))
    lower = Window.partitionBy("_g", "r").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("before") + F.coalesce(F.sum("n").over(lower), F.lit(0))
    inside = inside.withColumn("at", at).select("_g", F.explode(F.filter("ranks", lambda k: (k >= F.col("at")) & (k < F.col("at") + F.col("n")))).alias("rank"), "v")
    found = wanted.filter("low = high").select("_g", F.explode("ranks").alias("rank"), F.col("low").alias("v")).unionByName(inside)
    found = found.groupBy("_g").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def percentile(q: float) -> Column:
        place = F.col("last") * F.lit(q)
        low, high = F.floor(place), F.ceil(place)
        between = (high - place) * F.col("at")[low] + (place - low) * F.col("at")[high]
        return F.when(low == high, F.col("at")[low]).otherwise(between)

    last = wanted.groupBy("_g").agg(F.first("last").alias("last"))
    percentiles = found.join(last, "_g").select("_g", F.array(*map(percentile, qs)).alias("_q"))
    return rows.groupBy(*keys).agg(*aggregates).withColumn("_g", group).join(percentiles, "_g", "left").drop("_g")
