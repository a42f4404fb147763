"""Exact quantiles per group, and the time before each time, against sorted lists."""

from __future__ import annotations

import math
import random

from trafficlens.operators.quantiles import exact_quantiles


def test_quantiles_match_sorted_values(spark):
    rng = random.Random(3)
    groups = {"few": [5], "same": [7] * 9, "zero": [0, 0, 1], "wide": [rng.randrange(0, 10 ** rng.randrange(1, 12))
                                                                       for _ in range(3000)]}
    rows = [(k, v, 1) for k, values in groups.items() for v in values] + [("few", None, 4), ("none", None, 1)]
    percents = {"low": 5, "median": 50, "high": 95, "top": 100}
    got = exact_quantiles(spark.createDataFrame(rows, "k string, value long, n long").repartition(5), ["k"], percents)
    want = {(k, *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percents.values())) for k, v in groups.items()}
    assert {tuple(r) for r in got.collect()} == want


def test_quantiles_count_repeated_values(spark):
    rows = spark.createDataFrame([("a", 1, 2), ("a", 9, 1), ("a", 1, 3), ("a", 4, 5)], "k string, value long, n long")
    assert [tuple(r) for r in exact_quantiles(rows, ["k"], {"m": 50, "h": 60}).collect()] == [("a", 4, 4)]
