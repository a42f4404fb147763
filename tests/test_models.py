"""Both classifiers on windows and batches they didn't learn from, and a second run."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.plans import models


def scored(spark, name, path):
    """Predictions with labels, of what was held out."""
    if name == "batches":  # anomalous ones are rare
        return models.batch_anomaly_model(spark, data_dir("sf0.1")).where("held_out"), models.BATCH_KEYS
    root = data_dir("sf0.01")
    labels = models.window_features(spark, root).select(*models.KEYS, "label")
    found = models.window_anomaly_model(spark, root, str(path))
    assert found.where((F.floor(F.col("anchor_us") / 1_000_000) % 2) == 0).count() == 0
    return found.join(labels, models.KEYS), models.KEYS


@pytest.mark.parametrize("name,accuracy,area", [("windows", 0.85, 0.9), ("batches", 0.8, 0.9)])
def test_quality_and_repeated_runs(spark, tmp_path, name, accuracy, area):
    runs = []
    for n in range(2):
        rows, keys = scored(spark, name, tmp_path / str(n))
        quality = models.quality(rows)
        assert quality["balanced_accuracy"] >= accuracy and quality["roc_auc"] >= area, quality
        runs.append({tuple(r[k] for k in keys): (r.prediction, round(r.score, 9)) for r in rows.collect()})
    assert runs[0] == runs[1]


def test_few_rows_are_trained_on_in_few_parts(spark):
    rows = spark.range(12_000).repartition(300)
    assert models.for_training(rows, 12_000, ["id"]).rdd.getNumPartitions() == 2
    assert models.for_training(rows.limit(10), 10, ["id"]).rdd.getNumPartitions() == 1
