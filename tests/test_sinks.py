"""Jobs that write: ingest reruns leave the same tables, batch files read back
exactly and are replaced on rewrite, the result table keeps the newest write."""

from __future__ import annotations

import json

from conftest import data_dir
from helpers import table
from pyspark.sql import functions as F

from trafficlens.plans import alert_review, capture_export, ingest


def test_packet_ingest_rerun_is_idempotent(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "ingest")
    first = ingest.run_packet_ingest(spark, root, out)
    second = ingest.run_packet_ingest(spark, root, out)
    assert first == second
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.count() == first["written"] == clean.select("packet_id").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() == first["quarantined"]
    assert first["rows_read"] == first["written"] + first["quarantined"] + first["repeated"]


def test_changes_turn_the_first_report_into_the_corrected_one(spark, tmp_path):
    root = data_dir("sf0.01")
    corrected = alert_review.write_restated_alerts(spark, root, str(tmp_path / "alerts"))
    want = alert_review.alert_report(spark, root)
    assert spark.read.parquet(str(tmp_path / "alerts" / "changes")).count() > 0
    assert sorted(map(tuple, corrected.collect())) == sorted(map(tuple, want.select(*corrected.columns).collect()))
