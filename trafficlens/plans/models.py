"""A learned classifier of per-source one-second windows (Normal or Anomaly).

Windows are the detection windows; each is described by traffic features computed
with built-in aggregates (no label is used). A gradient-boosted tree model from
Spark ML is trained on labelled windows that open in even seconds and scores every
window that opens in an odd second, so training and scoring never share a window.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficlens.operators import detect
from trafficlens.plans import detection
from trafficlens.session import scratch_path

FEATURES = ["packets", "unique_ports", "syn_count", "bytes", "span_us", "dst_hosts", "mean_size",
            "syn_share", "port_share", "resets", "acks", "rate"]
KEYS = ["sensor_id", "src_ip", "anchor_us"]
#: Rows that are worth a task in training, and the most that one should hold.
PART_ROWS = (5_000, 1_000_000)


def window_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per detection window with traffic features and its label: Anomaly if
    more than half of its labelled packets say so, Normal if it has labelled packets
    otherwise, null without labelled packets."""
    cols = detection.COUNTER_INPUT + ["label"]
    c = detect.distinct_in_windows(detection.packets(spark, root, cols))
    flags = F.col("tcp_flags")
    g = c.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("packets"), F.count_distinct("dst_port").alias("unique_ports"),
        F.count_if(detect.is_syn()).alias("syn_count"),
        F.coalesce(F.sum("packet_size"), F.lit(0)).alias("bytes"),
        (F.max("ts_us") - F.min("ts_us")).alias("span_us"),
        F.count_distinct("dst_ip").alias("dst_hosts"),
        F.count_if(F.coalesce(flags.bitwiseAND(4) != 0, F.lit(False))).alias("resets"),
        F.count_if(flags == 16).alias("acks"),
        F.count(F.col("label")).alias("_labelled"),
        F.count_if(F.col("label") == "Anomaly").alias("_anomalous"))
    g = (g.withColumn("mean_size", F.col("bytes") / F.col("packets"))
         .withColumn("syn_share", F.col("syn_count") / F.col("packets"))
         .withColumn("port_share", F.col("unique_ports") / F.col("packets"))
         .withColumn("rate", F.col("packets") / (F.col("span_us") / F.lit(1e6) + F.lit(0.001))))
    label = (F.when(F.col("_labelled") == 0, F.lit(None))
             .when(F.col("_anomalous") * 2 > F.col("_labelled"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return g.withColumn("label", label).select(
        *KEYS, *[F.col(f).cast("double").alias(f) for f in FEATURES], "label")


def _even(col="anchor_us"):
    return (F.floor(F.col(col) / F.lit(1_000_000)) % 2) == 0


def for_training(rows: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """The ``n`` rows in as few parts as keep the cluster busy, always in the same order.

    Training passes over its rows hundreds of times, and each part costs a task and its answer to
    the driver every time.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, n // PART_ROWS[0]), n // PART_ROWS[1])
    return rows.repartition(parts, *keys).sortWithinPartitions(*keys)


def train(windows: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the classifier on labelled windows that open in even seconds. Anomalous
    windows are rare, so each class is weighted by the inverse of its share."""
    train_rows = windows.where(_even() & F.col("label").isNotNull())
    counts = train_rows.agg(F.count_if(F.col("label") == 1.0).alias("a"), F.count(F.lit(1)).alias("n")).first()
    ratio = (counts["n"] - counts["a"]) / counts["a"] if counts["a"] else 1.0
    train_rows = train_rows.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(ratio)).otherwise(F.lit(1.0)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=40,
                      maxDepth=5, seed=seed)])
    return pipe.fit(for_training(train_rows, counts["n"], KEYS))


def score(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Prediction and anomaly score (probability of Anomaly) of odd-second windows."""
    odd = windows.where(~_even())
    p = model.transform(odd).withColumn("score", vector_to_array("probability")[1])
    return p.select(*KEYS, F.when(F.col("score") >= 0.5, "Anomaly").otherwise("Normal").alias("prediction"),
                    "score", "label")


def quality(scored: DataFrame) -> dict:
    """Balanced accuracy and ROC area on scored windows that carry a label."""
    lab = scored.where(F.col("label").isNotNull())
    pred = (F.col("prediction") == "Anomaly").cast("double")
    r = lab.agg(
        (F.sum(F.when(F.col("label") == 1.0, pred)) / F.sum(F.when(F.col("label") == 1.0, 1.0))).alias("tpr"),
        (F.sum(F.when(F.col("label") == 0.0, 1.0 - pred)) / F.sum(F.when(F.col("label") == 0.0, 1.0))).alias("tnr"),
    ).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(lab)
    return {"balanced_accuracy": ((r["tpr"] or 0.0) + (r["tnr"] or 0.0)) / 2, "roc_auc": auc}


def save(model: PipelineModel, path: str, metrics: dict | None = None) -> None:
    """Save the fitted model with its feature list (and metrics when given)."""
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    meta = {"features": FEATURES, "metrics": metrics or {}}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "feature_list"))


def window_anomaly_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on even-second windows, score odd-second windows, save the model with
    its features and metrics (under the checkpoint folder unless ``model_path``)."""
    windows = window_features(spark, root).cache()
    model = train(windows)
    scored = score(model, windows).cache()
    metrics = quality(scored)
    save(model, model_path or scratch_path(spark, "window-anomaly-model"), metrics)
    return scored.select(*KEYS, "prediction", "score")


BATCH_FEATURES = ["packets", "span_us", "sources", "dst_ports", "syn_share", "mean_size", "peak_window",
                  "peak_ports", "peak_syn", "seconds", "peak_second", "mean_second", "sd_second"]
BATCH_KEYS = ["sensor_id", "batch_id"]


def batch_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per closed one-minute batch: its size and mix, the peaks of the
    detection counters inside it, and its per-second packet profile (number of active
    seconds, peak, mean and spread of packets per second); the label as for windows,
    by majority of labelled packets."""
    from trafficlens.operators import batches as B
    cols = detection.COUNTER_INPUT + ["label"]
    c = detect.detection_counters(detection.packets(spark, root, cols)).select(
        "packet_id", "packet_count", "unique_ports", "syn_count")
    b = B.assign_batches(detection.packets(spark, root, cols)).where(F.col("closed"))
    j = b.join(c, "packet_id")
    per_second = j.groupBy(*BATCH_KEYS, F.floor(F.col("ts_us") / F.lit(1_000_000)).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"))
    profile = per_second.groupBy(*BATCH_KEYS).agg(
        F.count(F.lit(1)).alias("seconds"), F.max("_n").alias("peak_second"),
        F.avg("_n").alias("mean_second"), F.coalesce(F.stddev_pop("_n"), F.lit(0.0)).alias("sd_second"))
    syn = F.coalesce(F.col("tcp_flags").bitwiseAND(2) != 0, F.lit(False))
    g = j.groupBy(*BATCH_KEYS).agg(
        F.count(F.lit(1)).alias("packets"), (F.max("ts_us") - F.min("ts_us")).alias("span_us"),
        F.count_distinct("src_ip").alias("sources"), F.count_distinct("dst_port").alias("dst_ports"),
        (F.count_if(syn) / F.count(F.lit(1))).alias("syn_share"), F.avg("packet_size").alias("mean_size"),
        F.max("packet_count").alias("peak_window"), F.max("unique_ports").alias("peak_ports"),
        F.max("syn_count").alias("peak_syn"),
        F.count(F.col("label")).alias("_labelled"), F.count_if(F.col("label") == "Anomaly").alias("_anomalous"))
    label = (F.when(F.col("_labelled") == 0, F.lit(None))
             .when(F.col("_anomalous") * 2 > F.col("_labelled"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return g.join(profile, BATCH_KEYS).withColumn("label", label).select(
        *BATCH_KEYS, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in BATCH_FEATURES], "label")


def batch_anomaly_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Classify every closed one-minute batch. The model learns from labelled batches
    with an even batch number; batches with an odd number are held out for
    :func:`quality`. Output sensor_id, batch_id, prediction, score (probability of
    Anomaly), label and ``held_out``."""
    rows = batch_features(spark, root).cache()
    even = (F.col("batch_id") % 2) == 0
    train_rows = rows.where(even & F.col("label").isNotNull())
    counts = train_rows.agg(F.count_if(F.col("label") == 1.0).alias("a"), F.count(F.lit(1)).alias("n")).first()
    ratio = (counts["n"] - counts["a"]) / counts["a"] if counts["a"] else 1.0
    train_rows = train_rows.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(ratio)).otherwise(F.lit(1.0)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=BATCH_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=40, maxDepth=4,
                      seed=seed)]).fit(for_training(train_rows, counts["n"], BATCH_KEYS))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*BATCH_KEYS, F.when(F.col("score") >= 0.5, "Anomaly").otherwise("Normal")
                         .alias("prediction"), "score", "label", (~even).alias("held_out"))
