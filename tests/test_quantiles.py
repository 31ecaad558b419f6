"""Percentiles by rank selection equal those of all values in order. The values are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.functions import quantiles

QS = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]


@pytest.mark.parametrize("ranges", [quantiles.RANGES_PER_FOLD, 1])
def test_equal_to_percentiles_of_sorted_values(spark, monkeypatch, ranges):
    monkeypatch.setattr(quantiles, "RANGES_PER_FOLD", ranges)
    rng = random.Random(3)
    groups = {None: [rng.gauss(0, 50) for _ in range(300)], "ties": [rng.choice([1.5, 2.0, 2.5]) for _ in range(101)], "one": [7.0], "none": [None],
              "wide": [10.0 ** rng.uniform(-9, 9) for _ in range(200)] + [None], "odd": [float("nan"), 1.0, -1e300, 1e300, 0.0]}
    rows = spark.createDataFrame([(g, 1, v) for g, values in groups.items() for v in values], "g string, h int, v double")
    found = quantiles.summarised(rows, ["g", "h"], "v", QS, F.count("*").alias("n"))
    assert found.columns == ["g", "h", "n", "_q"]
    want = rows.groupBy("g", "h").agg(F.count("*").alias("n"), F.percentile("v", QS).alias("_q"))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
