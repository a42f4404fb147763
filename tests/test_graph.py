"""Connected components of long paths, hubs and separate pairs."""

from __future__ import annotations

from trafficlens.operators.graph import connected_components


def test_components_of_any_shape(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    hub = [(1000, 1000 + i) for i in range(1, 60)] + [(1000, 1001)]
    edges = spark.createDataFrame([*path, *hub, (5000, 4000), (7, None), (6000, 6000)], "src long, dst long")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    want = {i: 0 for i in range(41)} | {i: 1000 for i in range(1000, 1060)} | {4000: 4000, 5000: 4000, 6000: 6000}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
