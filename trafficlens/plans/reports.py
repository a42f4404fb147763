"""Reports over packets and alerts for triage, capacity and data-quality work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficlens.operators import detect
from trafficlens.operators.graph import connected_components
from trafficlens.operators.sessions import number_sessions, prior_running_max
from trafficlens.plans import accounts, batches, detection, results, uploads
from trafficlens.schema import PACKET_FIELDS
from trafficlens.sources.tables import read_table

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
LATE_DELAY_US = 120_000_000


def hour_of(col: str):
    return (F.floor(F.col(col) / F.lit(HOUR_US)) * F.lit(HOUR_US)).cast("long")


def day_of(col: str):
    return F.date_from_unix_date(F.floor(F.col(col) / F.lit(DAY_US)).cast("int"))


def _alerts_with_dst(spark: SparkSession, root: str) -> DataFrame:
    return detect.alerts(detection.counters(spark, root), extra_cols=["dst_ip"])


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per sensor, source, rule and UTC hour: count, peak value, first and
    last alert and distinct windows."""
    a = detection.source_alerts(spark, root)
    return a.groupBy("sensor_id", "src_ip", "rule", hour_of("ts_us").alias("hour_us")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("value").alias("max_value"),
        F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us"),
        F.count_distinct("anchor_us").alias("windows"))


def alert_incidents(spark: SparkSession, root: str, gap_us: int = 60_000_000) -> DataFrame:
    """Each source's alerts merged into incidents split by quiet gaps over a minute.

    Alerts are first summed up over stretches of one gap, which no incident border can cut, so
    detection runs once and only the small table of stretches is put in order."""
    keys = ["sensor_id", "src_ip"]

    def peak(metric):
        return F.coalesce(F.max(F.when(F.col("metric") == metric, F.col("value"))), F.lit(0)).cast("long")

    stretches = detection.source_alerts(spark, root).groupBy(
        *keys, F.floor(F.col("ts_us") / F.lit(gap_us)).alias("stretch")).agg(
        F.min("ts_us").alias("start_us"), F.max("ts_us").alias("end_us"),
        F.count_distinct("packet_id").alias("alerted_packets"), F.collect_set("rule").alias("rules"),
        peak("PacketsPerSecond").alias("max_packets"), peak("UniquePorts").alias("max_ports"),
        peak("SynCount").alias("max_syn"))
    numbered = number_sessions(stretches, keys, "start_us", "end_us", gap_us, "incident_no")
    return numbered.groupBy(*keys, "incident_no").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
        F.sum("alerted_packets").alias("alerted_packets"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"),
        F.max("max_packets").alias("max_packets"), F.max("max_ports").alias("max_ports"),
        F.max("max_syn").alias("max_syn"))


def top_talkers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each sensor's ``k`` busiest sources per UTC day by packets, then bytes, then
    address text."""
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "ts_us", "src_ip", "packet_size"])
    g = p.groupBy("sensor_id", day_of("ts_us").alias("day"), "src_ip").agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("bytes"))
    per_day = Window.partitionBy("sensor_id", "day")
    ranked = g.withColumn("rank", F.row_number().over(
        per_day.orderBy(F.desc("packets"), F.desc("bytes"), F.asc("src_ip"))))
    ranked = ranked.withColumn("share", F.col("packets") / F.sum("packets").over(per_day))
    return ranked.where(F.col("rank") <= k).select(
        "sensor_id", "day", F.col("rank").cast("int"), "src_ip", "packets", "bytes", "share")


def sensor_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per sensor and UTC hour. Copies are removed first (a balanced shuffle
    on packet_id); the counts then aggregate map-side before the shuffle by hour."""
    any_null = F.lit(False)
    for c in PACKET_FIELDS:
        any_null = any_null | F.col(c).isNull()
    p = detection.packets(spark, root).select(
        "packet_id", "sensor_id", "ts_us", "packet_size", "src_ip", "dst_ip", "tcp_flags",
        any_null.alias("any_null")).dropDuplicates(["packet_id"])
    flags = F.col("tcp_flags")
    return p.groupBy("sensor_id", hour_of("ts_us").alias("hour_us")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("dst_ip").alias("destinations"),
        F.count_if(F.coalesce(flags.bitwiseAND(2) != 0, F.lit(False))).alias("syn_packets"),
        F.count_if(F.coalesce(flags.bitwiseAND(4) != 0, F.lit(False))).alias("resets"),
        F.count_if("any_null").alias("null_rows"))


def attacker_targets(spark: SparkSession, root: str) -> DataFrame:
    """For every alerting source: its packets, distinct hosts and ports touched,
    alerts per rule, first and last alert."""
    a = detection.source_alerts(spark, root)
    per_alerts = a.groupBy("sensor_id", "src_ip").agg(
        F.count_if(F.col("rule") == "FloodSuspected").alias("flood_alerts"),
        F.count_if(F.col("rule") == "PortScanSuspected").alias("scan_alerts"),
        F.count_if(F.col("rule") == "HighSynRate").alias("syn_alerts"),
        F.min("ts_us").alias("first_alert_us"), F.max("ts_us").alias("last_alert_us"))
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "src_ip", "dst_ip", "dst_port"])
    told = ["flood_alerts", "scan_alerts", "syn_alerts", "first_alert_us", "last_alert_us"]
    return p.join(per_alerts, ["sensor_id", "src_ip"]).groupBy("sensor_id", "src_ip", *told).agg(
        F.count(F.lit(1)).alias("packets"), F.count_distinct("dst_ip").alias("dst_hosts"),
        F.count_distinct("dst_port").alias("dst_ports")).select(
        "sensor_id", "src_ip", "packets", "dst_hosts", "dst_ports", "flood_alerts",
        "scan_alerts", "syn_alerts", "first_alert_us", "last_alert_us")


def local_time_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: how the logged wall-clock text compares with capture time, read in
    the sensor's zone with its daylight-saving rules."""
    sensors = read_table(spark, root, "sensors").select("sensor_id", "tz")
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "ts_us", "timestamp"])
    p = p.join(sensors, "sensor_id", "left")
    wall = F.try_to_timestamp(F.col("timestamp"), F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & wall.isNotNull()
    parsed = F.when(ok, F.unix_seconds(F.to_utc_timestamp(wall, F.col("tz"))))
    p = p.withColumn("skew_s", parsed - F.floor(F.col("ts_us") / F.lit(1_000_000)))
    stats = p.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("skew_s").isNull()).alias("unparsed"),
        F.count_if(F.col("skew_s") == 0).alias("matching"),
        F.min("skew_s").alias("min_skew_s"), F.max("skew_s").alias("max_skew_s"))
    modes = (p.where(F.col("skew_s").isNotNull()).groupBy("sensor_id", "skew_s").count()
             .groupBy("sensor_id").agg(F.max_by("skew_s", F.struct(F.col("count"), -F.col("skew_s")))
                                       .alias("usual_skew_s")))
    out = read_table(spark, root, "sensors").select("sensor_id", "tz").join(stats, "sensor_id", "left") \
        .join(modes, "sensor_id", "left")
    return out.select("sensor_id", "tz",
                      F.coalesce("packets", F.lit(0)).cast("long").alias("packets"),
                      F.coalesce("unparsed", F.lit(0)).cast("long").alias("unparsed"),
                      F.coalesce("matching", F.lit(0)).cast("long").alias("matching"),
                      F.col("min_skew_s").cast("long"), F.col("max_skew_s").cast("long"),
                      F.col("usual_skew_s").cast("long"))


def late_rows(spark: SparkSession, root: str, delay_us: int = LATE_DELAY_US) -> DataFrame:
    """Distinct packets with ``late``: arriving in (sent_us, packet_id) order, a row
    is late when its capture time is more than ``delay_us`` below the largest capture
    time seen before it (the streaming watermark, shared by all sensors)."""
    p = detection.packets(spark, root, ["packet_id", "sensor_id", "ts_us", "sent_us"])
    m = prior_running_max(p, ["sent_us", "packet_id"], "ts_us", "sent_us", 1_000_000, "_seen_max")
    late = F.coalesce(F.col("ts_us") < F.col("_seen_max") - F.lit(delay_us), F.lit(False))
    return m.withColumn("late", late).drop("_seen_max").dropDuplicates(["packet_id"])


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: rows, repeated deliveries and the delay distribution of packets,
    with the packets a two-minute streaming delay would drop."""
    raw = detection.packets(spark, root, ["packet_id", "sensor_id"]).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"))
    d = late_rows(spark, root).withColumn("delay", F.col("sent_us") - F.col("ts_us"))
    per = d.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("delay") <= 2_000_000).alias("within_2s"),
        F.count_if(F.col("delay") <= 60_000_000).alias("within_1m"),
        F.count_if(F.col("delay") <= 120_000_000).alias("within_2m"),
        F.count_if(F.col("delay") <= 3_600_000_000).alias("within_1h"),
        F.max("delay").alias("max_delay_us"),
        F.count_if(F.col("late")).alias("late_2m"))
    s = read_table(spark, root, "sensors").select("sensor_id")
    out = s.join(raw, "sensor_id", "left").join(per, "sensor_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select("sensor_id", z("rows"), z("packets"),
                      (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("packets"), F.lit(0)))
                      .cast("long").alias("repeated"),
                      z("within_2s"), z("within_1m"), z("within_2m"), z("within_1h"),
                      F.col("max_delay_us").cast("long"), z("late_2m"))


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's last capture and whether it was silent in the data's final hour."""
    p = detection.packets(spark, root, ["packet_id", "sensor_id", "ts_us"])
    t = p.agg(F.max("ts_us")).scalar()
    per = p.groupBy("sensor_id").agg(
        F.max("ts_us").alias("last_us"),
        F.count_distinct(F.when(F.col("ts_us") > t - F.lit(HOUR_US), F.col("packet_id")))
        .alias("last_hour_packets"))
    s = read_table(spark, root, "sensors").select("sensor_id", "site")
    out = s.join(per, "sensor_id", "left")
    lh = F.coalesce(F.col("last_hour_packets"), F.lit(0)).cast("long")
    return out.select("sensor_id", "site", "last_us", lh.alias("last_hour_packets"),
                      (lh == 0).alias("silent"), F.col("last_us").isNotNull().alias("ever_seen"))


def approx_distinct_sources(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sources per sensor and UTC hour (HyperLogLog++, relative
    standard deviation ``rsd``); sketches merge map-side, so cost grows with groups,
    not rows."""
    p = detection.packets(spark, root, ["sensor_id", "ts_us", "src_ip"])
    return p.groupBy("sensor_id", hour_of("ts_us").alias("hour_us")).agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("sources_est"))


def packet_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile packet sizes per sensor and UTC day
    (Greenwald-Khanna summaries with rank error about 1/``accuracy``)."""
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "ts_us", "packet_size"])
    p = p.where(F.col("packet_size").isNotNull())
    q = F.percentile_approx("packet_size", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("sensor_id", day_of("ts_us").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("sensor_id", "day", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def heavy_hitter_ports(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Destination ports taking at least ``share`` of a sensor's packets per UTC day.
    Port counts per sensor-day are at most 65,536 rows, so exact counts (partial
    aggregation, then a small window for the day total) are cheaper than a sketch
    and meet any error bound."""
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "ts_us", "dst_port"])
    p = p.where(F.col("dst_port").isNotNull())
    g = p.groupBy("sensor_id", day_of("ts_us").alias("day"), "dst_port").agg(F.count(F.lit(1)).alias("c"))
    g = g.withColumn("_n", F.sum("c").over(Window.partitionBy("sensor_id", "day")))
    return g.where(F.col("c") >= F.lit(share) * F.col("_n")).select(
        "sensor_id", "day", "dst_port", F.col("c").cast("double").alias("packets_est"))


def approx_slow_scans(spark: SparkSession, root: str, min_ports: int = 100) -> DataFrame:
    """Sources touching at least ``min_ports`` distinct destination ports within a UTC
    hour, and whether the one-second rule caught them in that hour. Distinct ports
    are counted exactly with a two-level aggregation (at most 65,536 ports per
    group), which meets the error bound of an estimate at lower cost than
    per-group sketches."""
    p = detection.packets(spark, root, ["sensor_id", "src_ip", "ts_us", "dst_port"]).where(
        F.col("dst_port").isNotNull())
    pairs = p.select("sensor_id", "src_ip", hour_of("ts_us").alias("hour_us"), "dst_port").distinct()
    g = pairs.groupBy("sensor_id", "src_ip", "hour_us").agg(F.count(F.lit(1)).alias("_p"))
    g = g.where(F.col("_p") >= min_ports)
    caught = (detection.port_scan_alerts(spark, root)
              .select("sensor_id", "src_ip", hour_of("ts_us").alias("hour_us")).distinct()
              .withColumn("caught_by_rule", F.lit(True)))
    return g.join(caught, ["sensor_id", "src_ip", "hour_us"], "left").select(
        "sensor_id", "src_ip", "hour_us", F.col("_p").cast("double").alias("ports_est"),
        F.coalesce(F.col("caught_by_rule"), F.lit(False)).alias("caught_by_rule"))


def attack_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Alerting sources grouped into campaigns: connected components of the graph
    linking each alert's source to its packet's destination, over all sensors."""
    a = _alerts_with_dst(spark, root).select("src_ip", "dst_ip").checkpoint()
    edges = a.where(F.col("dst_ip").isNotNull()).select(
        F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst")).distinct()
    nodes = a.select(F.col("src_ip").alias("src"), F.col("src_ip").alias("dst")).distinct()
    labels = connected_components(edges.unionByName(nodes))
    sources = a.select(F.col("src_ip").alias("node")).distinct().join(labels, "node")
    targets = a.where(F.col("dst_ip").isNotNull()).select(F.col("dst_ip").alias("node")).distinct() \
        .join(labels, "node")
    per_src_alerts = a.groupBy(F.col("src_ip").alias("node")).agg(F.count(F.lit(1)).alias("_n")) \
        .join(labels, "node")
    comp = (sources.groupBy("label").agg(F.count(F.lit(1)).alias("sources"))
            .join(targets.groupBy("label").agg(F.count(F.lit(1)).alias("targets")), "label", "left")
            .join(per_src_alerts.groupBy("label").agg(F.sum("_n").alias("alerts")), "label", "left"))
    return sources.join(comp, "label").select(
        F.col("node").alias("src_ip"), F.col("label").alias("campaign"),
        F.col("sources").cast("long"), F.coalesce(F.col("targets"), F.lit(0)).cast("long").alias("targets"),
        F.col("alerts").cast("long"))


def sensor_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day of the data: traffic, alerts per rule, alerting sources,
    closed upload batches (dated by their closing packet) and labelled anomalies."""
    p = detection.distinct_packets(spark, root, ["packet_id", "sensor_id", "ts_us", "src_ip",
                                                 "packet_size", "label"])
    days = p.agg(F.min("ts_us").alias("lo"), F.max("ts_us").alias("hi"))
    lo = days.select(F.floor(F.col("lo") / F.lit(DAY_US)).cast("int")).scalar()
    hi = days.select(F.floor(F.col("hi") / F.lit(DAY_US)).cast("int")).scalar()
    grid = read_table(spark, root, "sensors").select(
        "sensor_id", F.explode(F.sequence(lo, hi)).alias("_d")).select(
        "sensor_id", F.date_from_unix_date("_d").alias("day"))
    traffic = p.groupBy("sensor_id", day_of("ts_us").alias("day")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("src_ip").alias("sources"),
        F.count_if(F.col("label") == "Anomaly").alias("anomaly_packets"))
    a = detection.source_alerts(spark, root)
    al = a.groupBy("sensor_id", day_of("ts_us").alias("day")).agg(
        F.count_if(F.col("rule") == "FloodSuspected").alias("flood_alerts"),
        F.count_if(F.col("rule") == "PortScanSuspected").alias("scan_alerts"),
        F.count_if(F.col("rule") == "HighSynRate").alias("syn_alerts"),
        F.count_distinct("src_ip").alias("alerting_sources"))
    b = batches.batch_assign(spark, root).where(F.col("is_trigger"))
    cb = b.groupBy("sensor_id", day_of("ts_us").alias("day")).agg(F.count(F.lit(1)).alias("closed_batches"))
    out = grid.join(traffic, ["sensor_id", "day"], "left").join(al, ["sensor_id", "day"], "left") \
        .join(cb, ["sensor_id", "day"], "left")
    cols = ["packets", "bytes", "sources", "flood_alerts", "scan_alerts", "syn_alerts",
            "alerting_sources", "closed_batches", "anomaly_packets"]
    return out.select("sensor_id", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def account_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per account email: sign-ins, accepted uploads, stored results
    and result reads."""
    def ev(df, ts, **flags):
        return df.select("email", day_of(ts).alias("day"),
                         *[F.coalesce(c, F.lit(False)).cast("long").alias(n) for n, c in flags.items()])
    names = ["signins_ok", "signins_failed", "uploads_accepted", "results_written",
             "results_failed", "reads_found", "reads_not_found"]

    def full(df, ts, **flags):
        return ev(df, ts, **{n: flags.get(n, F.lit(False)) for n in names})

    s = accounts.signin_audit(spark, root).join(
        read_table(spark, root, "auth_requests").select("auth_id", "ts_us"), "auth_id").where(
        F.col("status") == "checked")
    s = full(s, "ts_us", signins_ok=F.col("success"), signins_failed=~F.col("success"))
    v = uploads.validated(spark, root).where(F.col("status") == "accepted")
    u = full(v, "received_us", uploads_accepted=F.lit(True))
    w = full(uploads.upload_scoring(spark, root), "write_us", results_written=F.lit(True),
             results_failed=F.col("outcome") != "model_ok")
    r = results.result_lookup(spark, root).where(F.col("status").isin("found", "not_found")).join(
        read_table(spark, root, "result_reads").select("read_id", "ts_us"), "read_id")
    r = full(r, "ts_us", reads_found=F.col("status") == "found",
             reads_not_found=F.col("status") == "not_found")
    allv = s.unionByName(u).unionByName(w).unionByName(r).where(F.col("email").isNotNull())
    return allv.groupBy("email", "day").agg(*[F.sum(n).cast("long").alias(n) for n in names])


_ALERTS_SQL = detection.SOURCE_ALERTS_SQL.replace(
    "\nSELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, rule, metric, value,",
    "\n, al AS (SELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, rule, metric, value, dst_ip,", 1
).rstrip() + ")\n"

_DAY_SQL = "CAST(to_timestamp(CAST(floor({c} / 86400000000) AS BIGINT) * 86400) AS DATE)"

ALERT_SUMMARY_SQL = _ALERTS_SQL + """
SELECT sensor_id, src_ip, rule, CAST(floor(ts_us / 3600000000) AS BIGINT) * 3600000000 AS hour_us,
       count(*) AS alerts, max(value) AS max_value, min(ts_us) AS first_us, max(ts_us) AS last_us,
       count(DISTINCT anchor_us) AS windows
FROM al GROUP BY ALL
"""

ALERT_INCIDENTS_SQL = _ALERTS_SQL + """
, ap AS (SELECT sensor_id, src_ip, packet_id, ts_us FROM al GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(ts_us) OVER w IS NULL OR ts_us - lag(ts_us) OVER w > 60000000
                     THEN 1 ELSE 0 END AS st
      FROM ap WINDOW w AS (PARTITION BY sensor_id, src_ip ORDER BY ts_us, packet_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id, src_ip ORDER BY ts_us, packet_id
                              ROWS UNBOUNDED PRECEDING) - 1 AS incident_no FROM g)
SELECT n.sensor_id, n.src_ip, n.incident_no, min(al.ts_us) AS start_us, max(al.ts_us) AS end_us,
       count(DISTINCT al.packet_id) AS alerted_packets, list_sort(list_distinct(list(al.rule))) AS rules,
       coalesce(max(value) FILTER (WHERE metric = 'PacketsPerSecond'), 0) AS max_packets,
       coalesce(max(value) FILTER (WHERE metric = 'UniquePorts'), 0) AS max_ports,
       coalesce(max(value) FILTER (WHERE metric = 'SynCount'), 0) AS max_syn
FROM n JOIN al ON al.packet_id = n.packet_id GROUP BY ALL
"""

TOP_TALKERS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log),
g AS (SELECT sensor_id, {_DAY_SQL.format(c='ts_us')} AS day, src_ip, count(*) AS packets,
             coalesce(sum(packet_size), 0) AS bytes FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, day
                                   ORDER BY packets DESC, bytes DESC, src_ip) AS rank,
             packets / sum(packets) OVER (PARTITION BY sensor_id, day) AS share FROM g)
SELECT sensor_id, day, CAST(rank AS INTEGER) AS rank, src_ip, packets, bytes, share
FROM r WHERE rank <= 10
"""

SENSOR_HOURLY_TRAFFIC_SQL = """
WITH p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log)
SELECT sensor_id, CAST(floor(ts_us / 3600000000) AS BIGINT) * 3600000000 AS hour_us,
       count(*) AS packets, coalesce(sum(packet_size), 0) AS bytes,
       count(DISTINCT src_ip) AS sources, count(DISTINCT dst_ip) AS destinations,
       count(*) FILTER (WHERE (tcp_flags & 2) <> 0) AS syn_packets,
       count(*) FILTER (WHERE (tcp_flags & 4) <> 0) AS resets,
       count(*) FILTER (WHERE timestamp IS NULL OR src_ip IS NULL OR src_port IS NULL
         OR dst_ip IS NULL OR dst_port IS NULL OR packet_size IS NULL OR tcp_flags IS NULL
         OR seq IS NULL OR ack IS NULL OR "window" IS NULL) AS null_rows
FROM p GROUP BY ALL
"""

ATTACKER_TARGETS_SQL = _ALERTS_SQL + """
, pa AS (SELECT sensor_id, src_ip, count(*) FILTER (WHERE rule = 'FloodSuspected') AS flood_alerts,
                count(*) FILTER (WHERE rule = 'PortScanSuspected') AS scan_alerts,
                count(*) FILTER (WHERE rule = 'HighSynRate') AS syn_alerts,
                min(ts_us) AS first_alert_us, max(ts_us) AS last_alert_us FROM al GROUP BY ALL),
tt AS (SELECT sensor_id, src_ip, count(*) AS packets, count(DISTINCT dst_ip) AS dst_hosts,
             count(DISTINCT dst_port) AS dst_ports FROM p GROUP BY ALL)
SELECT tt.sensor_id, tt.src_ip, packets, dst_hosts, dst_ports, flood_alerts, scan_alerts,
       syn_alerts, first_alert_us, last_alert_us
FROM pa JOIN tt ON tt.sensor_id = pa.sensor_id AND tt.src_ip = pa.src_ip
"""

LOCAL_TIME_RECONCILE_SQL = r"""
WITH p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log),
x AS (SELECT p.sensor_id,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN CAST(epoch(timezone(s.tz, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'))) AS BIGINT)
                  - CAST(floor(ts_us / 1000000) AS BIGINT) END AS skew_s
      FROM p LEFT JOIN sensors s ON s.sensor_id = p.sensor_id),
st AS (SELECT sensor_id, count(*) AS packets, count(*) FILTER (WHERE skew_s IS NULL) AS unparsed,
              count(*) FILTER (WHERE skew_s = 0) AS matching, min(skew_s) AS min_skew_s,
              max(skew_s) AS max_skew_s FROM x GROUP BY 1),
m AS (SELECT sensor_id, skew_s, count(*) AS c FROM x WHERE skew_s IS NOT NULL GROUP BY ALL),
md AS (SELECT sensor_id, arg_max(skew_s, (c, -skew_s)) AS usual_skew_s FROM m GROUP BY 1)
SELECT s.sensor_id, s.tz, coalesce(packets, 0) AS packets, coalesce(unparsed, 0) AS unparsed,
       coalesce(matching, 0) AS matching, min_skew_s, max_skew_s, usual_skew_s
FROM sensors s LEFT JOIN st ON st.sensor_id = s.sensor_id LEFT JOIN md ON md.sensor_id = s.sensor_id
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH o AS (SELECT *, max(ts_us) OVER (ORDER BY sent_us, packet_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM packet_log),
p AS (SELECT DISTINCT ON (packet_id) *, sent_us - ts_us AS delay,
             coalesce(ts_us < m - 120000000, false) AS late FROM o),
r AS (SELECT sensor_id, count(*) AS rows FROM packet_log GROUP BY 1),
d AS (SELECT sensor_id, count(*) AS packets, count(*) FILTER (WHERE delay <= 2000000) AS within_2s,
             count(*) FILTER (WHERE delay <= 60000000) AS within_1m,
             count(*) FILTER (WHERE delay <= 120000000) AS within_2m,
             count(*) FILTER (WHERE delay <= 3600000000) AS within_1h,
             max(delay) AS max_delay_us, count(*) FILTER (WHERE late) AS late_2m FROM p GROUP BY 1)
SELECT s.sensor_id, coalesce(rows, 0) AS rows, coalesce(packets, 0) AS packets,
       coalesce(rows, 0) - coalesce(packets, 0) AS repeated, coalesce(within_2s, 0) AS within_2s,
       coalesce(within_1m, 0) AS within_1m, coalesce(within_2m, 0) AS within_2m,
       coalesce(within_1h, 0) AS within_1h, max_delay_us, coalesce(late_2m, 0) AS late_2m
FROM sensors s LEFT JOIN r ON r.sensor_id = s.sensor_id LEFT JOIN d ON d.sensor_id = s.sensor_id
"""

SILENT_SENSORS_SQL = """
WITH t AS (SELECT max(ts_us) AS t FROM packet_log),
per AS (SELECT sensor_id, max(ts_us) AS last_us,
               count(DISTINCT packet_id) FILTER (WHERE ts_us > (SELECT t FROM t) - 3600000000)
                 AS last_hour_packets FROM packet_log GROUP BY 1)
SELECT s.sensor_id, s.site, last_us, coalesce(last_hour_packets, 0) AS last_hour_packets,
       coalesce(last_hour_packets, 0) = 0 AS silent, last_us IS NOT NULL AS ever_seen
FROM sensors s LEFT JOIN per ON per.sensor_id = s.sensor_id
"""

HEAVY_HITTER_PORTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log WHERE dst_port IS NOT NULL),
g AS (SELECT sensor_id, {_DAY_SQL.format(c='ts_us')} AS day, dst_port, count(*) AS c
      FROM p GROUP BY ALL),
n AS (SELECT *, sum(c) OVER (PARTITION BY sensor_id, day) AS tot FROM g)
SELECT sensor_id, day, dst_port, CAST(c AS DOUBLE) AS packets_est FROM n WHERE c >= 0.01 * tot
"""

APPROX_SLOW_SCANS_SQL = _ALERTS_SQL + """
, g AS (SELECT sensor_id, src_ip, CAST(floor(ts_us / 3600000000) AS BIGINT) * 3600000000 AS hour_us,
               count(DISTINCT dst_port) AS ports FROM packet_log GROUP BY ALL HAVING ports >= 100)
SELECT sensor_id, src_ip, hour_us, CAST(ports AS DOUBLE) AS ports_est,
       EXISTS (SELECT 1 FROM al WHERE al.sensor_id = g.sensor_id AND al.src_ip = g.src_ip
               AND al.rule = 'PortScanSuspected'
               AND CAST(floor(al.ts_us / 3600000000) AS BIGINT) * 3600000000 = g.hour_us)
         AS caught_by_rule
FROM g
"""


def _nested(sql: str) -> str:
    return "(" + sql.strip() + "\n)"


SENSOR_DAILY_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (packet_id) * FROM packet_log),
days AS (SELECT unnest(range(CAST(floor(min(ts_us) / 86400000000) AS BIGINT),
                             CAST(floor(max(ts_us) / 86400000000) AS BIGINT) + 1)) AS d FROM p),
grid AS (SELECT s.sensor_id, CAST(to_timestamp(d * 86400) AS DATE) AS day FROM sensors s, days),
tr AS (SELECT sensor_id, {_DAY_SQL.format(c='ts_us')} AS day, count(*) AS packets,
              coalesce(sum(packet_size), 0) AS bytes, count(DISTINCT src_ip) AS sources,
              count(*) FILTER (WHERE label = 'Anomaly') AS anomaly_packets FROM p GROUP BY ALL),
al AS {_nested(detection.SOURCE_ALERTS_SQL)},
ag AS (SELECT sensor_id, {_DAY_SQL.format(c='ts_us')} AS day,
              count(*) FILTER (WHERE rule = 'FloodSuspected') AS flood_alerts,
              count(*) FILTER (WHERE rule = 'PortScanSuspected') AS scan_alerts,
              count(*) FILTER (WHERE rule = 'HighSynRate') AS syn_alerts,
              count(DISTINCT src_ip) AS alerting_sources FROM al GROUP BY ALL),
ba AS {_nested(batches.BATCH_ASSIGN_SQL)},
cb AS (SELECT sensor_id, {_DAY_SQL.format(c='ts_us')} AS day, count(*) AS closed_batches
       FROM ba WHERE is_trigger GROUP BY ALL)
SELECT g.sensor_id, g.day, coalesce(packets, 0) AS packets, coalesce(bytes, 0) AS bytes,
       coalesce(sources, 0) AS sources, coalesce(flood_alerts, 0) AS flood_alerts,
       coalesce(scan_alerts, 0) AS scan_alerts, coalesce(syn_alerts, 0) AS syn_alerts,
       coalesce(alerting_sources, 0) AS alerting_sources, coalesce(closed_batches, 0) AS closed_batches,
       coalesce(anomaly_packets, 0) AS anomaly_packets
FROM grid g LEFT JOIN tr ON tr.sensor_id = g.sensor_id AND tr.day = g.day
LEFT JOIN ag ON ag.sensor_id = g.sensor_id AND ag.day = g.day
LEFT JOIN cb ON cb.sensor_id = g.sensor_id AND cb.day = g.day
"""

ACCOUNT_ACTIVITY_REPORT_SQL = f"""
WITH si AS (SELECT s.email, a.ts_us, s.success FROM {_nested(accounts.SIGNIN_AUDIT_SQL)} s
            JOIN auth_requests a ON a.auth_id = s.auth_id WHERE s.status = 'checked'),
up AS (SELECT ua.email, u.received_us FROM {_nested(uploads.UPLOAD_VALIDATE_SQL)} u
       JOIN {_nested(uploads.UPLOAD_ATTRIBUTE_SQL)} ua ON ua.request_id = u.request_id
       WHERE u.status = 'accepted'),
wr AS {_nested(uploads.UPLOAD_SCORING_SQL)},
rd AS (SELECT l.email, r.ts_us, l.status FROM {_nested(results.RESULT_LOOKUP_SQL)} l
       JOIN result_reads r ON r.read_id = l.read_id WHERE l.status IN ('found', 'not_found')),
ev AS (
  SELECT email, ts_us AS t, CASE WHEN success THEN 1 ELSE 0 END AS signins_ok,
         CASE WHEN success THEN 0 ELSE 1 END AS signins_failed, 0 AS uploads_accepted,
         0 AS results_written, 0 AS results_failed, 0 AS reads_found, 0 AS reads_not_found FROM si
  UNION ALL SELECT email, received_us, 0, 0, 1, 0, 0, 0, 0 FROM up
  UNION ALL SELECT email, write_us, 0, 0, 0, 1, CASE WHEN outcome <> 'model_ok' THEN 1 ELSE 0 END, 0, 0 FROM wr
  UNION ALL SELECT email, ts_us, 0, 0, 0, 0, 0, CASE WHEN status = 'found' THEN 1 ELSE 0 END,
                   CASE WHEN status = 'not_found' THEN 1 ELSE 0 END FROM rd)
SELECT email, {_DAY_SQL.format(c='t')} AS day, sum(signins_ok) AS signins_ok,
       sum(signins_failed) AS signins_failed, sum(uploads_accepted) AS uploads_accepted,
       sum(results_written) AS results_written, sum(results_failed) AS results_failed,
       sum(reads_found) AS reads_found, sum(reads_not_found) AS reads_not_found
FROM ev WHERE email IS NOT NULL GROUP BY ALL
"""

ATTACK_CAMPAIGNS_SQL = detection.SOURCE_ALERTS_SQL.replace(
    "\nSELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, rule, metric, value,",
    "\n, al AS (SELECT sensor_id, packet_id, src_ip, ts_us, anchor_us, rule, metric, value, dst_ip,", 1
).rstrip() + """)
, e AS (SELECT src_ip AS a, dst_ip AS b FROM al WHERE dst_ip IS NOT NULL
        UNION SELECT dst_ip, src_ip FROM al WHERE dst_ip IS NOT NULL),
nodes AS (SELECT src_ip AS n FROM al UNION SELECT dst_ip FROM al WHERE dst_ip IS NOT NULL),
walk(n, reach) AS (SELECT n, n FROM nodes UNION SELECT e.b, w.reach FROM walk w JOIN e ON e.a = w.n),
comp AS (SELECT n, min(reach) AS campaign FROM walk GROUP BY n),
srcs AS (SELECT DISTINCT src_ip FROM al),
tgts AS (SELECT DISTINCT dst_ip FROM al WHERE dst_ip IS NOT NULL),
per AS (SELECT c.campaign,
               count(DISTINCT s.src_ip) AS sources,
               (SELECT count(*) FROM tgts t JOIN comp c2 ON c2.n = t.dst_ip WHERE c2.campaign = c.campaign) AS targets,
               (SELECT count(*) FROM al JOIN comp c3 ON c3.n = al.src_ip WHERE c3.campaign = c.campaign) AS alerts
        FROM srcs s JOIN comp c ON c.n = s.src_ip GROUP BY c.campaign)
SELECT s.src_ip, c.campaign, per.sources, per.targets, per.alerts
FROM srcs s JOIN comp c ON c.n = s.src_ip JOIN per ON per.campaign = c.campaign
"""
