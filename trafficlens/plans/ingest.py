"""Packet ingest: validate shipped rows, drop repeated deliveries, write a clean table
partitioned by sensor and UTC date and a quarantine of bad rows with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficlens.operators.ingest import classify_packets
from trafficlens.schema import TABLES
from trafficlens.sources.tables import read_table

PACKET_COLUMNS = TABLES["packet_log"].fieldNames()


def classified(spark: SparkSession, root: str) -> DataFrame:
    return classify_packets(read_table(spark, root, "packet_log"),
                            read_table(spark, root, "sensors"))


def packet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The clean packet table: one row per good packet_id, columns unchanged."""
    return classified(spark, root).where(F.col("reason").isNull()).select(*PACKET_COLUMNS)


def packet_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad packets, once per packet_id, with the first failing check."""
    return classified(spark, root).where(F.col("reason").isNotNull()).select(*PACKET_COLUMNS, "reason")


def run_packet_ingest(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write ``clean`` (partitioned by sensor_id and UTC date) and ``quarantine``
    under ``out_dir``, replacing earlier output, and return the row counts.

    The classified rows are written once to a staging table so the two outputs and
    the report read the same materialized data rather than recomputing the input.
    """
    staged_path = f"{out_dir}/_staged"
    classified(spark, root).withColumn(
        "date", F.to_date(F.timestamp_micros(F.col("ts_us")))).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    (staged.where(F.col("reason").isNull()).select(*PACKET_COLUMNS, "date")
     .repartition("sensor_id", "date", F.hour(F.timestamp_micros(F.col("ts_us"))))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("sensor_id", "date").parquet(f"{out_dir}/clean"))
    (staged.where(F.col("reason").isNotNull()).select(*PACKET_COLUMNS, "reason")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("reason").parquet(f"{out_dir}/quarantine"))
    read = read_table(spark, root, "packet_log").count()
    counts = staged.agg(F.count(F.lit(1)).alias("packets"),
                        F.count_if(F.col("reason").isNotNull()).alias("quarantined")).first()
    return {"rows_read": read, "repeated": read - counts["packets"],
            "quarantined": counts["quarantined"], "written": counts["packets"] - counts["quarantined"]}


_INGEST_CTE = r"""
WITH p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log),
v AS (
  SELECT p.*, CASE
    WHEN p.sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
      THEN 'unknown_sensor'
    WHEN timestamp IS NULL OR NOT regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         OR try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp'
    WHEN src_ip IS NULL OR dst_ip IS NULL
         OR NOT regexp_full_match(src_ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
         OR NOT regexp_full_match(dst_ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
         OR list_max(list_transform(string_split(src_ip, '.'), lambda x: CAST(x AS INTEGER))) > 255
         OR list_max(list_transform(string_split(dst_ip, '.'), lambda x: CAST(x AS INTEGER))) > 255
      THEN 'bad_address'
    WHEN src_port IS NULL OR dst_port IS NULL OR src_port NOT BETWEEN 0 AND 65535
         OR dst_port NOT BETWEEN 0 AND 65535 THEN 'bad_port'
    WHEN packet_size IS NULL OR packet_size < 1 THEN 'bad_size'
    WHEN tcp_flags IS NULL OR tcp_flags NOT BETWEEN 0 AND 255 THEN 'bad_flags'
    WHEN seq IS NULL OR ack IS NULL OR seq NOT BETWEEN 0 AND 4294967295
         OR ack NOT BETWEEN 0 AND 4294967295 THEN 'bad_sequence'
    WHEN "window" IS NULL OR "window" NOT BETWEEN 0 AND 65535 THEN 'bad_window'
  END AS reason
  FROM p)
"""

PACKET_INGEST_SQL = _INGEST_CTE + """
SELECT * EXCLUDE (reason) FROM v WHERE reason IS NULL
"""

PACKET_QUARANTINE_SQL = _INGEST_CTE + """
SELECT * FROM v WHERE reason IS NOT NULL
"""
