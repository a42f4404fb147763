"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def mined(rows: list[tuple]) -> list[tuple]:
    rows = [(i, [floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if i is not None and label is not None and v and all(x is not None and isfinite(x) for x in v)]
    found = []
    for at, (anchor, vector, label) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, n != label) for k, (i, v, n) in enumerate(rows)
                        if k != at and len(v) == len(vector))
        for plus, positive, _ in [s for s in scored if not s[2]][:5]:
            fits = [(i, -s) for s, i, other in scored if other and -30 * plus <= -100 * s <= -90 * plus][:10]
            found += [(anchor, positive, rank, i, -plus, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


def made_up_vectors() -> list[tuple]:
    """Clusters, many copies of one vector, odd components and vectors of other sizes."""
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] * (i % 2 + 1) + 0.4 * rng.standard_normal(8)).tolist(), int(rng.integers(0, 4)), "own")
            for i in range(300)]
    rows += [(i, centres[0].tolist(), i % 2, "own") for i in range(300, 420)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8, [1.0, 2.0], [1.0, 3.0],
           [2.0, 2.0], [1e5] * 8]
    rows += [(430 + 10 * i, v, i % 2, "own") for i, v in enumerate(odd)]
    return [*rows, (None, [1.0] * 8, 1, "own"), (10, [1.0] * 8, None, "own"), (20, centres[1].tolist(), 1, "own")]


@pytest.mark.parametrize("block,anchors,first", [(4096, 8192, 32), (25, 7, 3)])
def test_equals_scoring_all_rows(spark, monkeypatch, block, anchors, first):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "FIRST", first)
    rows = made_up_vectors()
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows)


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, "own")], SCHEMA)
    for some in (rows, rows.limit(0)):
        assert hard_negatives.mine_hard_negatives(some, F.col("id") % 10 == 0).count() == 0


def test_the_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(np.array([int.from_bytes(k, "big") for k in hard_negatives.hilbert_keys(cells, 3)]))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_not_read():
    one = np.array([1], np.int64)
    wanted = hard_negatives.Wanted(np.array([[3, -2]]), one, one, np.array([0, 0, 0]), np.array([0, 13, -99]),
                                   np.array([99, 99, -9]), True)
    assert wanted.reach(np.array([1, 1]), np.array([4, 5])).tolist() == [0]
