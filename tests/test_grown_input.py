"""Anchored windows see every packet of a folder that grew since the last call."""

from __future__ import annotations

from helpers import packet_rows

from trafficlens.plans import detection


def rows(spark, start, n):
    return packet_rows(spark, [{"packet_id": start + i, "sensor_id": "s", "src_ip": "1.1.1.1", "dst_port": i,
                                "ts_us": (start + i) * 400_000, "tcp_flags": 2, "sent_us": 0} for i in range(n)])


def test_files_added_between_calls(spark, tmp_path):
    table = str(tmp_path / "packet_log.parquet")
    rows(spark, 0, 50).write.parquet(table)
    assert detection.anchored_window(spark, str(tmp_path)).count() == 50
    rows(spark, 50, 70).write.mode("append").parquet(table)
    assert detection.anchored_window(spark, str(tmp_path)).count() == 120
    assert not spark.sparkContext._jsc.getPersistentRDDs()
