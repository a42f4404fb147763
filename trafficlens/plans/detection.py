"""Detection jobs over the packet log: windows, counters, alerts, window summaries,
connection attempts and trace lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import detect
from trafficlens.sources.tables import read_table

COUNTER_INPUT = ["packet_id", "sensor_id", "src_ip", "ts_us", "dst_ip", "dst_port",
                 "tcp_flags", "packet_size"]


def packets(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The shipped packet rows (copies of a packet included), pruned to ``columns``."""
    df = read_table(spark, root, "packet_log")
    return df.select(*columns) if columns else df


def distinct_packets(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """One row per packet_id (rows sharing an id are identical copies)."""
    cols = columns or None
    df = packets(spark, root, cols)
    return df.dropDuplicates(["packet_id"])


def counters(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct packet with its one-second window and running counters."""
    return detect.detection_counters(packets(spark, root, COUNTER_INPUT))


def source_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Flood, port-scan and SYN-rate alerts per packet, as the capture agent raises
    them: per (sensor, source) one-second anchored windows, strict thresholds 200,
    20 and 50, one row per packet and firing rule."""
    return detect.alerts(counters(spark, root))


def anchored_window(spark: SparkSession, root: str) -> DataFrame:
    """Each packet's detection window start and its 0-based window number."""
    keys = detect.DETECT_KEYS + ["anchor_us"]
    w = detect.anchored_windows(packets(spark, root, ["packet_id", "sensor_id", "src_ip", "ts_us"]))
    w = w.repartition(*keys).dropDuplicates(keys + ["ts_us", "packet_id"])
    return w.select("packet_id", "sensor_id", "src_ip", "ts_us", "anchor_us", "window_no")


def running_packet_count(spark: SparkSession, root: str) -> DataFrame:
    """Packets so far in each packet's window, itself included."""
    return counters(spark, root).select("packet_id", "sensor_id", "src_ip", "anchor_us",
                                        "packet_count")


def running_unique_ports(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destination ports so far in each packet's window."""
    return counters(spark, root).select("packet_id", "sensor_id", "src_ip", "anchor_us",
                                        "unique_ports")


def running_syn_count(spark: SparkSession, root: str) -> DataFrame:
    """SYN-flagged packets so far in each packet's window."""
    return counters(spark, root).select("packet_id", "sensor_id", "src_ip", "anchor_us",
                                        "syn_count")


def source_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per detection window: packets, distinct ports, SYNs, last time, bytes."""
    return detect.source_window_stats(packets(spark, root, COUNTER_INPUT)).select(
        "sensor_id", "src_ip", "anchor_us", "packets", "unique_ports", "syn_count",
        "last_us", "bytes")


def _one_rule(spark: SparkSession, root: str, rule, limit: int | None) -> DataFrame:
    limits = {rule[0]: limit} if limit is not None else None
    return detect.alerts(counters(spark, root), rules=(rule,), limits=limits)


def flood_alerts(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """FloodSuspected alerts: packets whose window holds more than ``limit`` (200)."""
    return _one_rule(spark, root, detect.FLOOD, limit)


def port_scan_alerts(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """PortScanSuspected alerts: windows over ``limit`` (20) distinct ports."""
    return _one_rule(spark, root, detect.PORT_SCAN, limit)


def syn_rate_alerts(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """HighSynRate alerts: windows with more than ``limit`` (50) SYN packets."""
    return _one_rule(spark, root, detect.SYN_RATE, limit)


def syn_packets(spark: SparkSession, root: str) -> DataFrame:
    """Connection attempts: every packet with the SYN bit, SYN-ACK included."""
    cols = ["packet_id", "sensor_id", "ts_us", "src_ip", "src_port", "dst_ip", "dst_port",
            "tcp_flags"]
    # Filter before removing copies so the shuffle carries only SYN rows.
    return detect.syn_packets(packets(spark, root, cols)).dropDuplicates(["packet_id"])


def packet_trace(spark: SparkSession, root: str) -> DataFrame:
    """The agent's one-line trace for every packet."""
    cols = ["packet_id", "sensor_id", "ts_us", "timestamp", "src_ip", "src_port", "dst_ip",
            "dst_port"]
    return detect.packet_trace(distinct_packets(spark, root, cols))


def write_alerts(alert_rows: DataFrame, path: str) -> None:
    """Append alert rows to an alert table partitioned by sensor."""
    alert_rows.write.mode("append").partitionBy("sensor_id").parquet(path)


def write_trace(trace: DataFrame, path: str) -> None:
    """Write trace lines as text, one folder per sensor, in (ts_us, packet_id) order."""
    (trace.repartition("sensor_id").sortWithinPartitions("sensor_id", "ts_us", "packet_id")
     .select("sensor_id", "line").write.mode("overwrite").partitionBy("sensor_id").text(path))


# DuckDB statement of the detection windows, used as an independent test of the scan:
# anchors by recursion over "first time at least one second later", counters by
# window aggregates.
def detection_counters_sql(source: str = "packet_log") -> str:
    """The counters CTE ``c`` over the rows of ``source`` (a table or subquery)."""
    return DETECTION_COUNTERS_SQL.replace("FROM packet_log)", f"FROM {source})", 1)


DETECTION_COUNTERS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log),
t AS (SELECT DISTINCT sensor_id, src_ip, ts_us FROM p),
hop AS MATERIALIZED (
  SELECT a.sensor_id, a.src_ip, a.ts_us, b.ts_us AS next_us
  FROM t a ASOF JOIN t b
    ON a.sensor_id = b.sensor_id AND a.src_ip = b.src_ip AND a.ts_us + 1000000 <= b.ts_us),
anchors(sensor_id, src_ip, anchor_us) AS (
  SELECT sensor_id, src_ip, min(ts_us) FROM t GROUP BY 1, 2
  UNION ALL
  SELECT h.sensor_id, h.src_ip, h.next_us
  FROM anchors a JOIN hop h
    ON a.sensor_id = h.sensor_id AND a.src_ip = h.src_ip AND a.anchor_us = h.ts_us),
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, src_ip ORDER BY anchor_us) - 1
            AS window_no FROM anchors),
c AS MATERIALIZED (
  SELECT p.*, a.anchor_us, a.window_no,
         count(*) OVER w AS packet_count,
         count(DISTINCT p.dst_port) OVER w AS unique_ports,
         count(*) FILTER (WHERE (p.tcp_flags & 2) <> 0) OVER w AS syn_count
  FROM p ASOF JOIN numbered a
    ON p.sensor_id = a.sensor_id AND p.src_ip = a.src_ip AND p.ts_us >= a.anchor_us
  WINDOW w AS (PARTITION BY p.sensor_id, p.src_ip, a.anchor_us
               ORDER BY p.ts_us, p.packet_id ROWS UNBOUNDED PRECEDING))
"""

SOURCE_ALERTS_SQL = DETECTION_COUNTERS_SQL + """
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

ANCHORED_WINDOW_SQL = DETECTION_COUNTERS_SQL + """
SELECT packet_id, sensor_id, src_ip, ts_us, anchor_us, window_no FROM c
"""

RUNNING_PACKET_COUNT_SQL = DETECTION_COUNTERS_SQL + """
SELECT packet_id, sensor_id, src_ip, anchor_us, packet_count FROM c
"""

RUNNING_UNIQUE_PORTS_SQL = DETECTION_COUNTERS_SQL + """
SELECT packet_id, sensor_id, src_ip, anchor_us, unique_ports FROM c
"""

RUNNING_SYN_COUNT_SQL = DETECTION_COUNTERS_SQL + """
SELECT packet_id, sensor_id, src_ip, anchor_us, syn_count FROM c
"""

SOURCE_WINDOW_STATS_SQL = DETECTION_COUNTERS_SQL + """
SELECT sensor_id, src_ip, anchor_us, count(*) AS packets,
       count(DISTINCT dst_port) AS unique_ports,
       count(*) FILTER (WHERE (tcp_flags & 2) <> 0) AS syn_count,
       max(ts_us) AS last_us, coalesce(sum(packet_size), 0) AS bytes
FROM c GROUP BY sensor_id, src_ip, anchor_us
"""

FLOOD_ALERTS_SQL = DETECTION_COUNTERS_SQL + """
SELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, 'FloodSuspected' AS rule,
       'PacketsPerSecond' AS metric, packet_count AS value,
       'ALERT FloodSuspected Source=' || src_ip || ' PacketsPerSecond=' || packet_count AS line
FROM c WHERE packet_count > 200
"""

PORT_SCAN_ALERTS_SQL = DETECTION_COUNTERS_SQL + """
SELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, 'PortScanSuspected' AS rule,
       'UniquePorts' AS metric, unique_ports AS value,
       'ALERT PortScanSuspected Source=' || src_ip || ' UniquePorts=' || unique_ports AS line
FROM c WHERE unique_ports > 20
"""

SYN_RATE_ALERTS_SQL = DETECTION_COUNTERS_SQL + """
SELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, 'HighSynRate' AS rule,
       'SynCount' AS metric, syn_count AS value,
       'ALERT HighSynRate Source=' || src_ip || ' SynCount=' || syn_count AS line
FROM c WHERE syn_count > 50
"""

SYN_PACKETS_SQL = """
SELECT DISTINCT ON (packet_id) packet_id, sensor_id, ts_us, src_ip, src_port, dst_ip,
       dst_port, tcp_flags
FROM packet_log WHERE (tcp_flags & 2) <> 0
"""

PACKET_TRACE_SQL = """
SELECT DISTINCT ON (packet_id) packet_id, sensor_id, ts_us,
       '[' || coalesce(timestamp, '') || '] ' || coalesce(src_ip, '') || ':'
       || coalesce(CAST(src_port AS VARCHAR), '') || ' -> ' || coalesce(dst_ip, '') || ':'
       || coalesce(CAST(dst_port AS VARCHAR), '') AS line
FROM packet_log
"""
