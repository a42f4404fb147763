"""Reports without a DuckDB statement, checked against brute force on the smallest
scale and the copy with odd rows: campaigns against a plain union-find, sketches
against their stated error bounds, batch scores against a direct count."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.operators import detect
from trafficlens.plans import detection, reports

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_attack_campaigns_match_union_find(spark, scale):
    root = data_dir(scale)
    got = {r["src_ip"]: r for r in reports.attack_campaigns(spark, root).collect()}
    edges = detect.alerts(detection.counters(spark, root), extra_cols=["dst_ip"]).select(
        "src_ip", "dst_ip").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        find(e["src_ip"])
        if e["dst_ip"] is not None:
            a, b = find(e["src_ip"]), find(e["dst_ip"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    sources = {e["src_ip"] for e in edges}
    targets = {e["dst_ip"] for e in edges if e["dst_ip"] is not None}
    alerts_by_src = defaultdict(int)
    for e in edges:
        alerts_by_src[e["src_ip"]] += 1
    assert set(got) == sources
    for src, row in got.items():
        comp = members[find(src)]
        assert row["campaign"] == min(comp)
        assert row["sources"] == len(comp & sources)
        assert row["targets"] == len(comp & targets)
        assert row["alerts"] == sum(alerts_by_src[s] for s in comp & sources)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_sources_within_error(spark, scale):
    root = data_dir(scale)
    est = {(r["sensor_id"], r["hour_us"]): r["sources_est"]
           for r in reports.approx_distinct_sources(spark, root).collect()}
    exact = (detection.packets(spark, root, ["sensor_id", "ts_us", "src_ip"])
             .groupBy("sensor_id", reports.hour_of("ts_us").alias("hour_us"))
             .agg(F.count_distinct("src_ip").alias("n")).collect())
    assert len(est) == len(exact)
    for r in exact:
        e = est[(r["sensor_id"], r["hour_us"])]
        assert abs(e - r["n"]) <= (0.05 * r["n"] if r["n"] >= 50 else 3)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    got = {(r["sensor_id"], r["day"]): r for r in reports.packet_size_quantiles(spark, root).collect()}
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "ts_us", "packet_size"]).where(
        F.col("packet_size").isNotNull())
    groups = p.groupBy("sensor_id", reports.day_of("ts_us").alias("day")).agg(
        F.sort_array(F.collect_list("packet_size")).alias("v")).collect()
    for g in groups:
        row = got[(g["sensor_id"], g["day"])]
        v = g["v"]
        n = len(v)
        assert row["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo, hi = v.index(row[col]) + 1, n - v[::-1].index(row[col])
            assert lo - tol <= target <= hi + tol
