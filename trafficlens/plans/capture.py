"""Jobs over raw capture frames: the agent's TCP filter, strict decoding with a
rejects table, alerts straight from frames and per-file capture quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficlens.operators import decode, detect
from trafficlens.plans.detection import detection_counters_sql
from trafficlens.sources.tables import read_table


def frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frames")


def tcp_filter(spark: SparkSession, root: str) -> DataFrame:
    """Frames the capture agent would treat as TCP."""
    return decode.tcp_filter(frames(spark, root)).select(
        "frame_id", "sensor_id", "ts_us", "wire_len", "frame")


def packet_decode(spark: SparkSession, root: str) -> DataFrame:
    """Packet rows of the well-formed first-fragment IPv4 TCP frames."""
    good, _ = decode.decode_frames(frames(spark, root))
    return good


def packet_decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Frames that do not decode, with the first failing check."""
    _, bad = decode.decode_frames(frames(spark, root))
    return bad


def write_decoded(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write decoded packets and rejected frames (with reasons) under ``out_dir``."""
    c = decode.classify_frames(frames(spark, root)).drop("frame")
    c.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/classified")


def capture_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The agent's three alerts computed from raw frames: decode, then per
    (sensor, source) one-second windows ordered by (capture time, frame id)."""
    good, _ = decode.decode_frames(frames(spark, root))
    pk = good.withColumnRenamed("frame_id", "packet_id").select(
        "packet_id", "sensor_id", "src_ip", "ts_us", "dst_port", "tcp_flags")
    return detect.alerts(detect.detection_counters(pk))


def capture_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frames skipped by the capture alerts, counted by reason."""
    return packet_decode_rejects(spark, root).groupBy("reason").count()


def frame_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per capture file: frames, decoded, one count per reject reason, frames the
    agent's filter keeps, frames it keeps that strict decoding rejects (misread) and
    records stamped earlier than the record before them."""
    c = decode.classify_frames(frames(spark, root)).select(
        "sensor_id", "capture_file", "record_no", "ts_us", "reason",
        decode.agent_keeps().alias("_kept"))
    prev = F.lag("ts_us").over(Window.partitionBy("capture_file").orderBy("record_no"))
    c = c.withColumn("_ooo", F.when(F.col("ts_us") < prev, 1).otherwise(0))
    agent = F.col("_kept")
    aggs = [F.count(F.lit(1)).alias("frames"),
            F.count_if(F.col("reason").isNull()).alias("decoded")]
    aggs += [F.count_if(F.col("reason") == r).alias(r) for r in decode.REJECT_REASONS]
    aggs += [F.count_if(agent).alias("agent_kept"),
             F.count_if(agent & F.col("reason").isNotNull()).alias("misread"),
             F.sum("_ooo").cast("long").alias("out_of_order")]
    # Both the lag and the totals are per capture file: one shuffle serves both.
    return c.groupBy("capture_file", "sensor_id").agg(*aggs).select(
        "sensor_id", "capture_file", *[a for a in ["frames", "decoded"] + decode.REJECT_REASONS
                                       + ["agent_kept", "misread", "out_of_order"]])


_DECODE_CTE = """
WITH f AS (
  SELECT *, hex(frame) AS h, octet_length(frame) AS n,
         CASE WHEN octet_length(frame) >= 15
              THEN CAST(('0x' || substr(hex(frame), 29, 2)) AS INTEGER) END AS b14
  FROM frames),
g AS (
  SELECT *, b14 & 15 AS ihl, 14 + 4 * (b14 & 15) AS t FROM f),
r AS (
  SELECT *, CASE
    WHEN frame IS NULL THEN 'null_frame'
    WHEN n < 15 THEN 'short'
    WHEN substr(h, 25, 4) <> '0800' OR (b14 >> 4) <> 4 THEN 'not_ipv4'
    WHEN ihl < 5 THEN 'bad_header'
    WHEN n < 24 THEN 'short'
    WHEN substr(h, 47, 2) <> '06' THEN 'not_tcp'
    WHEN (CAST(('0x' || substr(h, 41, 4)) AS INTEGER) & 8191) <> 0 THEN 'fragment'
    WHEN n < t + 20 THEN 'short' END AS reason
  FROM g)
"""


def _hexnum(expr: str) -> str:
    return f"CAST(('0x' || {expr}) AS BIGINT)"


PACKET_DECODE_SQL = _DECODE_CTE + f"""
SELECT frame_id, sensor_id, ts_us,
       {_hexnum("substr(h, 53, 2)")} || '.' || {_hexnum("substr(h, 55, 2)")} || '.' ||
       {_hexnum("substr(h, 57, 2)")} || '.' || {_hexnum("substr(h, 59, 2)")} AS src_ip,
       CAST({_hexnum("substr(h, 2 * t + 1, 4)")} AS INTEGER) AS src_port,
       {_hexnum("substr(h, 61, 2)")} || '.' || {_hexnum("substr(h, 63, 2)")} || '.' ||
       {_hexnum("substr(h, 65, 2)")} || '.' || {_hexnum("substr(h, 67, 2)")} AS dst_ip,
       CAST({_hexnum("substr(h, 2 * t + 5, 4)")} AS INTEGER) AS dst_port,
       wire_len AS packet_size,
       CAST({_hexnum("substr(h, 2 * t + 27, 2)")} AS INTEGER) AS tcp_flags,
       {_hexnum("substr(h, 2 * t + 9, 8)")} AS seq,
       {_hexnum("substr(h, 2 * t + 17, 8)")} AS ack,
       CAST({_hexnum("substr(h, 2 * t + 29, 4)")} AS INTEGER) AS window
FROM r WHERE reason IS NULL
"""

TCP_FILTER_SQL = """
SELECT frame_id, sensor_id, ts_us, wire_len, frame FROM frames
WHERE frame IS NOT NULL AND octet_length(frame) >= 24 AND substr(hex(frame), 47, 2) = '06'
"""

FRAME_REJECT_SUMMARY_SQL = _DECODE_CTE + """
, o AS (
  SELECT *, CASE WHEN ts_us < lag(ts_us) OVER (PARTITION BY capture_file ORDER BY record_no)
                 THEN 1 ELSE 0 END AS ooo,
         (frame IS NOT NULL AND n >= 24 AND substr(h, 47, 2) = '06') AS kept
  FROM r)
SELECT sensor_id, capture_file, count(*) AS frames,
       count(*) FILTER (WHERE reason IS NULL) AS decoded,
       count(*) FILTER (WHERE reason = 'null_frame') AS null_frame,
       count(*) FILTER (WHERE reason = 'not_ipv4') AS not_ipv4,
       count(*) FILTER (WHERE reason = 'bad_header') AS bad_header,
       count(*) FILTER (WHERE reason = 'not_tcp') AS not_tcp,
       count(*) FILTER (WHERE reason = 'fragment') AS fragment,
       count(*) FILTER (WHERE reason = 'short') AS short,
       count(*) FILTER (WHERE kept) AS agent_kept,
       count(*) FILTER (WHERE kept AND reason IS NOT NULL) AS misread,
       sum(ooo) AS out_of_order
FROM o GROUP BY sensor_id, capture_file
"""


CAPTURE_ALERTS_SQL = detection_counters_sql(
    "(SELECT frame_id AS packet_id, * EXCLUDE (frame_id) FROM (" + PACKET_DECODE_SQL + "))"
) + """
SELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, rule, metric, value,
       'ALERT ' || rule || ' Source=' || src_ip || ' ' || metric || '=' || value AS line
FROM (
  SELECT *, 'FloodSuspected' AS rule, 'PacketsPerSecond' AS metric, packet_count AS value
  FROM c WHERE packet_count > 200
  UNION ALL
  SELECT *, 'PortScanSuspected', 'UniquePorts', unique_ports FROM c WHERE unique_ports > 20
  UNION ALL
  SELECT *, 'HighSynRate', 'SynCount', syn_count FROM c WHERE syn_count > 50)
"""

PACKET_DECODE_REJECTS_SQL = _DECODE_CTE + """
SELECT frame_id, sensor_id, capture_file, record_no, reason FROM r WHERE reason IS NOT NULL
"""

CAPTURE_REJECT_COUNTS_SQL = _DECODE_CTE + """
SELECT reason, count(*) AS count FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
