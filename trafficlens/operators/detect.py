"""Per-source detection: one-second anchored windows, running counters and the three
alert rules of the capture agent (flood, port scan, SYN rate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trafficlens.operators.anchors import assign_anchor, slot_anchors

DETECT_KEYS = ["sensor_id", "src_ip"]
WINDOW_US = 1_000_000

# The agent's rules: name, metric, counter column and default limit (strictly more).
FLOOD = ("FloodSuspected", "PacketsPerSecond", "packet_count", 200)
PORT_SCAN = ("PortScanSuspected", "UniquePorts", "unique_ports", 20)
SYN_RATE = ("HighSynRate", "SynCount", "syn_count", 50)
RULES = (FLOOD, PORT_SCAN, SYN_RATE)


def is_syn(flags_col: str = "tcp_flags"):
    """True when the SYN bit (value 2) is set; null flags are not SYN."""
    return F.coalesce((F.col(flags_col).bitwiseAND(F.lit(2)) != 0), F.lit(False))


def anchored_windows(packets: DataFrame, keys: list[str] | None = None,
                     ts_col: str = "ts_us", width_us: int = WINDOW_US) -> DataFrame:
    """Add ``anchor_us`` and ``window_no`` to every row of ``packets``.

    The key's first packet opens the first window; a packet at least ``width_us``
    after the current anchor opens the next one with its own time. Duplicated rows
    are kept as they are.
    """
    keys = keys or DETECT_KEYS
    anchors = slot_anchors(packets, keys, ts_col, width_us)
    return assign_anchor(packets, anchors, keys, ts_col, width_us)


def distinct_in_windows(packets: DataFrame, width_us: int = WINDOW_US, keys: list[str] | None = None,
                        id_col: str = "packet_id", ts_col: str = "ts_us") -> DataFrame:
    """One row per distinct ``id_col`` with its window, partitioned by window."""
    keys = keys or DETECT_KEYS
    win_keys = keys + ["anchor_us"]
    windowed = anchored_windows(packets, keys, ts_col, width_us)
    return windowed.repartition(*win_keys).dropDuplicates(win_keys + [ts_col, id_col])


def detection_counters(packets: DataFrame, width_us: int = WINDOW_US,
                       keys: list[str] | None = None, id_col: str = "packet_id",
                       ts_col: str = "ts_us") -> DataFrame:
    """One row per distinct ``id_col`` with its window and running counters.

    Adds ``anchor_us``, ``window_no``, ``packet_count`` (packets of the window so far,
    itself included), ``unique_ports`` (distinct non-null ``dst_port`` so far) and
    ``syn_count`` (SYN-flagged packets so far), ordered by (time, id).

    Rows repeating an id are removed inside the window stage: copies share key and
    time, so they land in the same window partition and no extra shuffle is needed.
    """
    keys = keys or DETECT_KEYS
    win_keys = keys + ["anchor_us"]
    windowed = distinct_in_windows(packets, width_us, keys, id_col, ts_col)
    order = [F.col(ts_col), F.col(id_col)]
    w = Window.partitionBy(*win_keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    first_port = Window.partitionBy(*win_keys, "dst_port").orderBy(*order)
    new_port = F.when(F.col("dst_port").isNotNull()
                      & (F.row_number().over(first_port) == 1), 1).otherwise(0)
    return (windowed
            .withColumn("_new_port", new_port)
            .withColumn("packet_count", F.count(F.lit(1)).over(w))
            .withColumn("unique_ports", F.sum("_new_port").over(w).cast("long"))
            .withColumn("syn_count", F.sum(is_syn().cast("long")).over(w))
            .drop("_new_port"))


def alert_line(rule_col, metric_col, src_col, value_col):
    """The agent's console alert text: ``ALERT <rule> Source=<ip> <metric>=<n>``."""
    return F.concat(F.lit("ALERT "), rule_col, F.lit(" Source="), src_col, F.lit(" "),
                    metric_col, F.lit("="), value_col.cast("string"))


def alerts(counters: DataFrame, rules=RULES, limits: dict | None = None,
           id_col: str = "packet_id", extra_cols: list[str] | None = None) -> DataFrame:
    """Explode counters into 0 to 3 alert rows per packet, in the order flood, scan,
    SYN. ``limits`` overrides a rule's limit by rule name. Nothing is suppressed:
    every packet of a window over the limit alerts."""
    limits = limits or {}
    entries = []
    for order, (rule, metric, counter, limit) in enumerate(rules):
        lim = limits.get(rule, limit)
        entries.append(F.when(F.col(counter) > F.lit(lim), F.struct(
            F.lit(order).alias("rule_order"), F.lit(rule).alias("rule"),
            F.lit(metric).alias("metric"), F.col(counter).cast("long").alias("value"))))
    fired = F.filter(F.array(*entries), lambda x: x.isNotNull())
    keep = ["sensor_id", id_col, "src_ip", "ts_us", "anchor_us"] + (extra_cols or [])
    out = (counters.select(*keep, F.inline(fired))
           .withColumn("line", alert_line(F.col("rule"), F.col("metric"), F.col("src_ip"),
                                          F.col("value"))))
    return out.select(*keep, "rule", "metric", "value", "line")


def source_window_stats(packets: DataFrame) -> DataFrame:
    """One row per detection window: packets,
    distinct non-null ports, SYN packets, last time and bytes (the state just before
    the window resets). Rows are partitioned by window already when they are counted."""
    return distinct_in_windows(packets).groupBy("sensor_id", "src_ip", "anchor_us").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_distinct("dst_port").alias("unique_ports"),
        F.count_if(is_syn()).alias("syn_count"),
        F.max("ts_us").alias("last_us"),
        F.coalesce(F.sum("packet_size").cast("long"), F.lit(0).cast("long")).alias("bytes"))


def syn_packets(packets: DataFrame) -> DataFrame:
    """Connection attempts: packets with the SYN bit set, SYN-ACK included."""
    return packets.where(is_syn())


def packet_trace(packets: DataFrame) -> DataFrame:
    """The agent's trace line per packet: ``[time] src:sport -> dst:dport``.
    A null value prints as empty text."""
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    line = F.concat(F.lit("["), txt("timestamp"), F.lit("] "), txt("src_ip"), F.lit(":"),
                    txt("src_port"), F.lit(" -> "), txt("dst_ip"), F.lit(":"), txt("dst_port"))
    return packets.select("packet_id", "sensor_id", "ts_us", line.alias("line"))
