"""Anchored one-second windows and one-minute batches against hand-worked cases and
a plain sequential loop."""

from __future__ import annotations

import random

from helpers import packet_rows, sequential_windows

from trafficlens.operators import detect

S = 1_000_000


def _windows(spark, times, key="k"):
    rows = [{"packet_id": i, "sensor_id": "s", "src_ip": key, "ts_us": t} for i, t in enumerate(times)]
    df = detect.anchored_windows(packet_rows(spark, rows))
    got = {r["packet_id"]: (r["anchor_us"], r["window_no"]) for r in df.collect()}
    return [got[i] for i in range(len(times))]


def test_new_anchor_is_the_packets_own_time(spark):
    times = [700_000, 1_200_000, 1_700_000, 2_600_000, 2_900_000]
    assert [a for a, _ in _windows(spark, times)] == [700_000, 700_000, 1_700_000, 1_700_000, 2_900_000]


def test_exactly_one_second_is_due(spark):
    assert _windows(spark, [0, 999_999, S]) == [(0, 0), (0, 0), (S, 1)]


def test_anchor_survives_gaps_and_slot_edges(spark):
    times = [0, 1_500_000, 2_200_000, 90 * S, 90 * S + 999_999, 91 * S + 999_998, 64 * S * 3 + 5]
    want = sequential_windows([("k", t, i) for i, t in enumerate(times)], S)
    assert _windows(spark, times) == [want[i] for i in range(len(times))]


def test_matches_sequential_loop_on_random_bursts(spark):
    rng = random.Random(7)
    rows = []
    pid = 0
    for key in ["a", "b", "c"]:
        t = rng.randrange(0, 5 * S)
        for _ in range(400):
            t += rng.choice([0, 1, 3_000, 250_000, 999_999, S, 1_000_001, 70 * S])
            rows.append({"packet_id": pid, "sensor_id": "s", "src_ip": key, "ts_us": t})
            pid += 1
    # Copies of a few rows, delivered twice.
    df = packet_rows(spark, rows + rows[:25]).repartition(5)
    got = detect.detection_counters(df).collect()
    want = sequential_windows([(r["src_ip"], r["ts_us"], r["packet_id"]) for r in rows], S)
    assert len(got) == len(rows)
    for r in got:
        assert (r["anchor_us"], r["window_no"]) == want[r["packet_id"]]


def test_running_counters_and_rules(spark):
    rows = [{"packet_id": i, "sensor_id": "s", "src_ip": "x", "ts_us": i, "dst_port": 80,
             "tcp_flags": 16} for i in range(203)]
    c = detect.detection_counters(packet_rows(spark, rows))
    flood = detect.alerts(c, rules=(detect.FLOOD,)).collect()
    assert sorted(r["value"] for r in flood) == [201, 202, 203]
    assert all(r["line"] == f"ALERT FloodSuspected Source=x PacketsPerSecond={r['value']}" for r in flood)


def test_port_scan_counts_ports_not_hosts(spark):
    rows = [{"packet_id": i, "sensor_id": "s", "src_ip": "x", "ts_us": i, "dst_port": 1000 + i,
             "dst_ip": "h"} for i in range(21)]
    rows.append({"packet_id": 21, "sensor_id": "s", "src_ip": "x", "ts_us": 21, "dst_port": 1000})
    rows += [{"packet_id": 100 + i, "sensor_id": "s", "src_ip": "y", "ts_us": i, "dst_port": 22,
              "dst_ip": f"h{i}"} for i in range(30)]
    scans = detect.alerts(detect.detection_counters(packet_rows(spark, rows)), rules=(detect.PORT_SCAN,))
    got = sorted((r["src_ip"], r["value"]) for r in scans.collect())
    assert got == [("x", 21), ("x", 21)]


def test_syn_ack_counts_and_ack_does_not(spark):
    flags = [2] * 50 + [18, 16]
    rows = [{"packet_id": i, "sensor_id": "s", "src_ip": "x", "ts_us": i, "tcp_flags": f}
            for i, f in enumerate(flags)]
    rows.append({"packet_id": 99, "sensor_id": "s", "src_ip": "x", "ts_us": 99, "tcp_flags": None})
    syn = detect.alerts(detect.detection_counters(packet_rows(spark, rows)), rules=(detect.SYN_RATE,))
    assert sorted(r["value"] for r in syn.collect()) == [51, 51, 51]


def test_empty_input_keeps_schema(spark):
    df = detect.detection_counters(packet_rows(spark, []))
    assert df.count() == 0
    assert {"anchor_us", "packet_count", "unique_ports", "syn_count"} <= set(df.columns)


def test_shuffles_of_large_tables_are_cut_finer_than_the_session_asks(spark):
    from pyspark.sql import functions as F

    from trafficlens.sources.tables import prepare

    prepare(spark)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, "20000")
    spark.conf.set(least, "10000")
    try:
        rows = spark.range(300_000).repartition("id")
        used = rows.select("id", F.spark_partition_id().alias("p")).groupBy("p").count().count()
    finally:
        spark.conf.unset(size)
        spark.conf.unset(least)
    assert used > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_small_parts_are_joined_up_to_a_size_that_a_task_can_sort(spark):
    from trafficlens.sources.tables import prepare

    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.unset(size)
    prepare(spark)
    assert spark.conf.get(size) == "16m"
    spark.conf.set(size, "8m")
    prepare(spark)
    assert spark.conf.get(size) == "8m"  # what the user asks for stays
    spark.conf.unset(size)
