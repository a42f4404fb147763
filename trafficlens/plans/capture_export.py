"""From raw capture frames to scored upload batches, as a capture agent makes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficlens.operators import batches as B
from trafficlens.plans import batches, capture
from trafficlens.sources.tables import read_table

#: When the agents started: 2026-03-07 00:00 UTC.
START_US = 1_772_841_600_000_000


def agent_packets(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Decoded frames as packets: with the frame's id and the agent's wall clock as ``timestamp``.
    That is in ``zone``, or else in the sensor's own (UTC for an unknown sensor)."""
    zones = read_table(spark, root, "sensors").select("sensor_id", "tz")
    local = F.from_utc_timestamp(F.timestamp_micros("ts_us"), F.coalesce(F.lit(zone), "tz", F.lit("UTC")))
    return capture.packet_decode(spark, root).join(zones, "sensor_id", "left").withColumn(
        "timestamp", F.date_format(local, "yyyy-MM-dd HH:mm:ss")).withColumnRenamed("frame_id", "packet_id").drop("tz")


def capture_export(spark: SparkSession, root: str, zone: str | None = None, start_us: int | None = START_US) -> DataFrame:
    """Every closed one-minute batch of the packets in raw frames: its name, CSV log, JSON upload
    document and whether one of its packets alerted. The first batch of a sensor begins at
    ``start_us``, or with its first packet if that is earlier or no start is given."""
    batched = B.assign_batches(agent_packets(spark, root, zone), start_us=start_us)
    zones = read_table(spark, root, "sensors").withColumn("tz", F.coalesce(F.lit(zone), "tz"))
    scores = batches.rule_scores(batched, capture.capture_alerts(spark, root))
    return batches.exported(B.collect_batches(batched, zones, other_zone=zone or "UTC")).join(
        scores.select("sensor_id", "batch_id", "prediction"), ["sensor_id", "batch_id"])


def write_capture_export(spark: SparkSession, root: str, out_dir: str, zone: str | None = None,
                         start_us: int | None = START_US) -> None:
    """Write a CSV log and a JSON upload document for each batch, the predictions, and the frames
    that don't decode with their reason. Running again replaces them."""
    done = capture_export(spark, root, zone, start_us).persist()
    batches.write_batch_files(done, out_dir)
    done.select("sensor_id", "batch_id", "batch_name", "prediction").write.mode("overwrite").parquet(f"{out_dir}/scores")
    capture.packet_decode_rejects(spark, root).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    done.unpersist()


_PACKETS = f"""(SELECT d.frame_id AS packet_id, d.* EXCLUDE (frame_id), strftime(
    timezone(coalesce(z.tz, 'UTC'), to_timestamp(d.ts_us // 1000000)), '%Y-%m-%d %H:%M:%S') AS timestamp
  FROM ({capture.PACKET_DECODE_SQL}) d LEFT JOIN sensors z ON z.sensor_id = d.sensor_id)"""

# The batch export over decoded frames, with a first anchor that may lie before all packets.
CAPTURE_EXPORT_SQL = f"""
WITH e AS ({batches.BATCH_EXPORT_SQL.replace("FROM packet_log)", f"FROM {_PACKETS})", 1).replace(
    "SELECT sensor_id, min(ts_us), CAST(NULL", f"SELECT sensor_id, least(min(ts_us), {START_US}), CAST(NULL", 1).replace(
    "FROM t a ASOF JOIN t b", f"""FROM (SELECT sensor_id, ts_us FROM t UNION
        SELECT sensor_id, least(min(ts_us), {START_US}) FROM t GROUP BY 1) a ASOF JOIN t b""", 1).replace(
    "SELECT cl.sensor_id, batch_id,", """SELECT cl.sensor_id, batch_id,
       (SELECT list(packet_id) FROM bb WHERE bb.sensor_id = cl.sensor_id AND bb.batch_id = cl.batch_id) AS ids,""", 1).replace(
    "timezone(s.tz,", "timezone(coalesce(s.tz, 'UTC'),", 1)}),
alerted AS (SELECT list(DISTINCT packet_id) AS ids FROM ({capture.CAPTURE_ALERTS_SQL}))
SELECT e.* EXCLUDE (ids),
       CASE WHEN list_has_any(e.ids, coalesce(alerted.ids, [])) THEN 'Anomaly' ELSE 'Normal' END AS prediction
FROM e, alerted
"""
