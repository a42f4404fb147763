"""Continuous ingest jobs, shipped packet rows and raw capture frames, and alert counts by minute.

The ingest jobs run as ``foreachBatch`` steps over file streams. Each micro-batch writes its
rows under ``<out>/<table>/micro_batch=<id>``, replacing an earlier attempt of the same
batch, so replays and restarts never add rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from trafficlens.operators import decode
from trafficlens.operators.ingest import with_reason
from trafficlens.schema import TABLES
from trafficlens.sources.tables import prepare
from trafficlens.streaming.arrivals import DELAY_US
from trafficlens.streaming.detect import ALERTS
from trafficlens.streaming.outputs import read_output, write_output
from trafficlens.streaming.source import EndMark, new_rows, run_available, run_writer

PACKET_COLUMNS = TABLES["packet_log"].fieldNames()


class PacketIngestStream:
    """Validate shipped rows and write clean and quarantined ones. Each packet may come once only,
    as from :func:`new_rows`; no row is dropped as late."""

    def __init__(self, spark: SparkSession, out_dir: str, sensors: DataFrame):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.sensors = sensors

    def step(self, batch: DataFrame, batch_id: int) -> None:
        prepare(self.spark)
        rows = with_reason(batch, self.sensors).cache()
        write_output(rows.where(F.col("reason").isNull()).select(*PACKET_COLUMNS), f"{self.out}/clean", batch_id)
        write_output(rows.where(F.col("reason").isNotNull()).select(*PACKET_COLUMNS, "reason"),
                     f"{self.out}/quarantine", batch_id)
        rows.unpersist()

    def clean(self) -> DataFrame:
        schema = TABLES["packet_log"]
        return read_output(self.spark, f"{self.out}/clean", schema).select(*PACKET_COLUMNS)

    def quarantine(self) -> DataFrame:
        schema = T.StructType([*TABLES["packet_log"].fields, T.StructField("reason", T.StringType())])
        return read_output(self.spark, f"{self.out}/quarantine", schema).select(*PACKET_COLUMNS, "reason")


class CaptureDecodeStream:
    """Decode capture files as they land. Each frame may come once only, as from :func:`new_rows`:
    a file read again then adds nothing, and one that spans micro-batches loses nothing."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")

    def step(self, batch: DataFrame, batch_id: int) -> None:
        prepare(self.spark)
        c = decode.classify_frames(batch).cache()
        write_output(c.where(F.col("reason").isNull()).select(*decode.DECODED_COLUMNS),
                     f"{self.out}/packets", batch_id)
        write_output(c.where(F.col("reason").isNotNull()).select("frame_id", "sensor_id", "capture_file", "reason"),
                     f"{self.out}/rejects", batch_id)
        c.unpersist()

    def packets(self) -> DataFrame:
        schema = decode.classify_frames(self.spark.createDataFrame([], TABLES["frames"])).select(
            *decode.DECODED_COLUMNS).schema
        return read_output(self.spark, f"{self.out}/packets", schema).select(*decode.DECODED_COLUMNS)

    def rejects(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/rejects",
                           "frame_id long, sensor_id string, capture_file string, reason string").select(
            "frame_id", "sensor_id", "capture_file", "reason")


def run_packet_ingest_stream(spark: SparkSession, source_dir: str, sensors: DataFrame, out_dir: str,
                             checkpoint: str, files_per_batch: int = 1) -> PacketIngestStream:
    """Load every available packet file under ``source_dir``; rerun to resume."""
    job = PacketIngestStream(spark, out_dir, sensors)
    run_available(new_rows(spark, "packet_log", source_dir, "packet_id", files_per_batch), job.step, checkpoint)
    return job


def run_capture_decode_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                              files_per_batch: int = 1) -> CaptureDecodeStream:
    """Decode every available frame file under ``source_dir``; rerun to resume."""
    job = CaptureDecodeStream(spark, out_dir)
    run_available(new_rows(spark, "frames", source_dir, "frame_id", files_per_batch), job.step, checkpoint)
    return job


def alert_minute_counts(alerts: DataFrame) -> DataFrame:
    """Per (sensor, rule, event-time minute): alerts, distinct sources and peak value,
    emitted once in append mode when the watermark of ``at`` passes the minute's end."""
    g = alerts.groupBy("sensor_id", "rule", F.window("at", "1 minute")).agg(
        F.count(F.lit(1)).alias("alerts"), F.size(F.collect_set("src_ip")).cast("long").alias("sources"),
        F.max("value").alias("max_value"))
    return g.select("sensor_id", "rule", (F.unix_micros(F.col("window.start"))).alias("minute_us"),
                    "alerts", "sources", "max_value")


def run_alert_counts_stream(spark: SparkSession, alerts_dir: str, out_dir: str, checkpoint: str,
                            ended: bool = False) -> DataFrame:
    """Count the alerts of the detection stream under ``alerts_dir`` per sensor, rule and minute.

    Each minute is written once, to the table ``minutes/`` under ``out_dir`` that is returned, when
    no alert can be added to it any more. Rerun to resume. Say that the alerts have ``ended`` to
    have the last minutes written as well.
    """
    end = EndMark(spark, out_dir)
    if ended:
        end.set()
    alerts = end.timed(spark.readStream.schema(ALERTS).parquet(alerts_dir), "ts_us", DELAY_US)
    minutes = alert_minute_counts(alerts)
    run_writer(spark, minutes.writeStream.format("parquet").option("path", f"{out_dir}/minutes"), checkpoint)
    return read_output(spark, f"{out_dir}/minutes", minutes.schema)
