"""Jobs that check the alerts themselves: corrections after late packets, how well each rule's limit
separates labelled traffic, and which labelled attacks the rules caught."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficlens.operators import detect
from trafficlens.operators.graph import connected_components
from trafficlens.operators.sessions import sessionize
from trafficlens.plans import detection
from trafficlens.session import checkpoint_dir

CUTOFF_US = 1_772_928_000_000_000  # 2026-03-08 00:00 UTC
REPORT_COLUMNS = ["sensor_id", "packet_id", "rule", "src_ip", "ts_us", "value"]


def alert_report(spark: SparkSession, root: str, cutoff_us: int = CUTOFF_US, late: bool = True) -> DataFrame:
    """Alerts over the packets captured before ``cutoff_us``; without ``late``, only over those
    that had arrived by then."""
    p = detection.packets(spark, root, [*detection.COUNTER_INPUT, "sent_us"]).where(F.col("ts_us") < cutoff_us)
    if not late:
        p = p.where(F.col("sent_us") <= cutoff_us)
    return detect.alerts(detect.detection_counters(p)).select(*REPORT_COLUMNS)


def alert_changes(first: DataFrame, corrected: DataFrame) -> DataFrame:
    """What turns the report ``first`` into ``corrected``: alerts added, withdrawn or revised."""
    none = F.lit(None).cast("long")
    both = first.withColumn("old_value", F.col("value")).withColumn("new_value", none).unionByName(
        corrected.withColumn("old_value", none).withColumn("new_value", F.col("value")))
    old, new = F.col("old_value"), F.col("new_value")
    change = F.when(old.isNull(), "added").when(new.isNull(), "withdrawn").otherwise("revised")
    return both.groupBy("packet_id", "rule").agg(
        *[F.max(c).alias(c) for c in ("sensor_id", "src_ip", "ts_us", "old_value", "new_value")]).where(
        ~old.eqNullSafe(new)).select(
        "sensor_id", "packet_id", "rule", "src_ip", "ts_us", change.alias("change"), "old_value", "new_value")


def apply_changes(reported: DataFrame, changes: DataFrame) -> DataFrame:
    """The corrected report: ``reported`` with the changes of :func:`alert_changes` made."""
    untouched = reported.join(changes.select("packet_id", "rule"), ["packet_id", "rule"], "left_anti")
    return untouched.select(*REPORT_COLUMNS).unionByName(
        changes.where(F.col("new_value").isNotNull()).withColumn("value", F.col("new_value")).select(*REPORT_COLUMNS))


def alert_restatement(spark: SparkSession, root: str, cutoff_us: int = CUTOFF_US) -> DataFrame:
    """How late packets change the alerts reported at ``cutoff_us``. They can move the start of a
    window, so packets that came in time gain and lose alerts too."""
    return alert_changes(alert_report(spark, root, cutoff_us, late=False), alert_report(spark, root, cutoff_us))


def write_restated_alerts(spark: SparkSession, root: str, path: str, cutoff_us: int = CUTOFF_US) -> DataFrame:
    """Write the first report to ``first`` under ``path``, its changes to ``changes`` and the report
    with them applied to ``corrected``, which is returned. A rerun replaces all three."""
    alert_report(spark, root, cutoff_us, late=False).write.mode("overwrite").parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    alert_changes(first, alert_report(spark, root, cutoff_us)).write.mode("overwrite").parquet(f"{path}/changes")
    apply_changes(first, spark.read.parquet(f"{path}/changes")).write.mode("overwrite").parquet(f"{path}/corrected")
    return spark.read.parquet(f"{path}/corrected")


def rule_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Alarms, false alarms, misses, precision and recall of each rule on labelled windows, at
    every limit that makes a difference and at the limit in use.

    Windows are counted per counter value first; only that small table is put in order. A window
    is an anomaly if more than half its labelled packets are.
    """
    c = detect.detection_counters(detection.packets(spark, root, [*detection.COUNTER_INPUT, "label"]))
    windows = c.groupBy("sensor_id", "src_ip", "anchor_us").agg(
        *[F.max(counter).alias(counter) for _, _, counter, _ in detect.RULES],
        F.count("label").alias("labelled"), F.count_if(F.col("label") == "Anomaly").alias("anomalous"))
    bad = (F.col("anomalous") * 2 > F.col("labelled")).cast("long")
    measured = windows.where(F.col("labelled") > 0).select(bad.alias("bad"), F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(counter).alias("limit")) for rule, _, counter, _ in detect.RULES])))
    counts = measured.groupBy("rule", "limit").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    fixed = spark.createDataFrame([(rule, at, 0, 0) for rule, _, _, used in detect.RULES for at in (0, used)],
                                  "rule string, limit long, n long, bad long")
    limits = counts.unionByName(fixed).groupBy("rule", "limit").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    per_rule = Window.partitionBy("rule")
    above = per_rule.orderBy(F.desc("limit")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    in_use = F.create_map(*[F.lit(x) for rule, _, _, used in detect.RULES for x in (rule, used)])
    found = limits.select(
        "rule", "limit", (F.col("limit") == in_use[F.col("rule")]).alias("in_use"),
        F.coalesce(F.sum("n").over(above), none).alias("flagged"),
        F.coalesce(F.sum("bad").over(above), none).alias("true_alarms"), F.sum("bad").over(per_rule).alias("anomalies"))
    hits = F.col("true_alarms")
    return found.select(
        "rule", "limit", "in_use", "flagged", "true_alarms", (F.col("flagged") - hits).alias("false_alarms"),
        (F.col("anomalies") - hits).alias("missed"), F.try_divide(hits, F.col("flagged")).alias("precision"),
        F.try_divide(hits, F.col("anomalies")).alias("recall"))


def attack_coverage(spark: SparkSession, root: str, gap_us: int = 60_000_000) -> DataFrame:
    """Each labelled attack, and whether the alert rules caught it, which ones, and how many of its
    packets passed before the first alert.

    Packets labelled as anomalies belong to one attack if they share a source or a target within
    ``gap_us``, directly or through others. Packets of one source (or target) without a longer
    pause are one run, so only runs have to be linked, not packets.
    """
    checkpoint_dir(spark)
    fired = F.array_compact(F.array(*[F.when(F.col(counter) > limit, F.lit(rule))
                                      for rule, _, counter, limit in detect.RULES]))
    c = detect.detection_counters(detection.packets(spark, root, [*detection.COUNTER_INPUT, "label"]))
    p = c.where(F.col("label") == "Anomaly").select("packet_id", "sensor_id", "ts_us", "src_ip", "dst_ip", fired.alias("fired"))

    def run(ip, number, target):
        return F.struct("sensor_id", F.col(ip).alias("ip"), F.col(number).alias("run"), F.lit(target).alias("target"))

    p = sessionize(p, ["sensor_id", "src_ip"], "ts_us", gap_us, "from_no").withColumn("source", run("src_ip", "from_no", False))
    p = p.checkpoint()
    aimed = sessionize(p.where(F.col("dst_ip").isNotNull()), ["sensor_id", "dst_ip"], "ts_us", gap_us, "to_no")
    links = aimed.select("source", run("dst_ip", "to_no", True).alias("aim")).unionByName(
        p.where(F.col("dst_ip").isNull()).select("source", F.col("source").alias("aim")))
    attack = connected_components(links, "source", "aim").select(F.col("node").alias("source"), F.col("label").alias("attack"))
    p = p.join(attack, "source").withColumn("at", F.struct("ts_us", "packet_id"))
    attacks = p.groupBy("attack").agg(
        F.min("packet_id").alias("attack_id"), F.first("sensor_id").alias("sensor_id"), F.min("ts_us").alias("start_us"),
        F.max("ts_us").alias("end_us"), F.count(F.lit(1)).alias("packets"), F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("dst_ip").alias("targets"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("fired")))).alias("rules"),
        F.min(F.when(F.size("fired") > 0, F.col("at"))).alias("first_alert"))
    passed = p.join(attacks.select("attack", "first_alert"), "attack").where(
        F.col("first_alert").isNull() | (F.col("at") < F.col("first_alert"))).groupBy("attack").agg(
        F.count(F.lit(1)).alias("missed"))
    return attacks.join(passed, "attack", "left").select(
        "attack_id", "sensor_id", "start_us", "end_us", "packets", "sources", "targets", "rules",
        F.col("first_alert.ts_us").alias("first_alert_us"), F.coalesce("missed", F.lit(0)).cast("long").alias("missed_packets"))


def _report_sql(where: str) -> str:
    source = f"(SELECT * FROM packet_log WHERE ts_us < {CUTOFF_US} {where})"
    return detection.SOURCE_ALERTS_SQL.replace("FROM packet_log)", f"FROM {source})", 1)


ALERT_RESTATEMENT_SQL = f"""
WITH a AS ({_report_sql(f"AND sent_us <= {CUTOFF_US}")}), b AS ({_report_sql("")})
SELECT coalesce(a.sensor_id, b.sensor_id) AS sensor_id, packet_id, rule, coalesce(a.src_ip, b.src_ip) AS src_ip,
       coalesce(a.ts_us, b.ts_us) AS ts_us,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       a.value AS old_value, b.value AS new_value
FROM a FULL JOIN b USING (packet_id, rule) WHERE a.value IS DISTINCT FROM b.value
"""

RULE_TUNING_SQL = detection.DETECTION_COUNTERS_SQL + """
, w AS (SELECT count(*) AS packets, count(DISTINCT dst_port) AS ports, count(*) FILTER (WHERE tcp_flags & 2 <> 0) AS syn,
               2 * count(*) FILTER (WHERE label = 'Anomaly') > count(label) AS bad
        FROM c GROUP BY sensor_id, src_ip, anchor_us HAVING count(label) > 0),
m AS (SELECT 'FloodSuspected' AS rule, packets AS v, bad FROM w
      UNION ALL SELECT 'PortScanSuspected', ports, bad FROM w UNION ALL SELECT 'HighSynRate', syn, bad FROM w),
used(rule, used) AS (VALUES ('FloodSuspected', 200), ('PortScanSuspected', 20), ('HighSynRate', 50)),
l AS (SELECT rule, v AS "limit" FROM m UNION SELECT rule, used FROM used UNION SELECT rule, 0 FROM used),
r AS (SELECT l.rule, "limit", "limit" = used AS in_use, count(*) FILTER (WHERE v > "limit") AS flagged,
             count(*) FILTER (WHERE v > "limit" AND bad) AS true_alarms,
             count(*) FILTER (WHERE v > "limit" AND NOT bad) AS false_alarms,
             count(*) FILTER (WHERE v <= "limit" AND bad) AS missed
      FROM l JOIN used USING (rule) LEFT JOIN m ON m.rule = l.rule GROUP BY ALL)
SELECT *, CASE WHEN flagged > 0 THEN true_alarms / flagged END AS precision,
       CASE WHEN true_alarms + missed > 0 THEN true_alarms / (true_alarms + missed) END AS recall
FROM r
"""

ATTACK_COVERAGE_SQL = detection.DETECTION_COUNTERS_SQL + """
, x AS (SELECT packet_id, sensor_id, ts_us, src_ip, dst_ip, list_filter([
          CASE WHEN packet_count > 200 THEN 'FloodSuspected' END, CASE WHEN syn_count > 50 THEN 'HighSynRate' END,
          CASE WHEN unique_ports > 20 THEN 'PortScanSuspected' END], lambda r: r IS NOT NULL) AS fired,
          ts_us - lag(ts_us) OVER (PARTITION BY sensor_id, src_ip ORDER BY ts_us) > 60000000 AS s,
          ts_us - lag(ts_us) OVER (PARTITION BY sensor_id, dst_ip ORDER BY ts_us) > 60000000 AS d
        FROM c WHERE label = 'Anomaly'),
y AS (SELECT *, 's ' || sensor_id || ' ' || src_ip || ' ' || count(*) FILTER (WHERE s) OVER (
               PARTITION BY sensor_id, src_ip ORDER BY ts_us) AS a,
             coalesce('d ' || sensor_id || ' ' || dst_ip || ' ' || count(*) FILTER (WHERE d) OVER (
               PARTITION BY sensor_id, dst_ip ORDER BY ts_us), 'none ' || packet_id) AS b FROM x),
e AS MATERIALIZED (SELECT a, b FROM y UNION SELECT b, a FROM y),
walk(n, reach) AS (SELECT a, a FROM e UNION SELECT e.b, w.reach FROM walk w JOIN e ON e.a = w.n),
k AS MATERIALIZED (SELECT n AS a, min(reach) AS attack FROM walk GROUP BY n),
z AS (SELECT *, min((ts_us, packet_id)) FILTER (WHERE len(fired) > 0) OVER (PARTITION BY attack) AS hit FROM y JOIN k USING (a))
SELECT min(packet_id) AS attack_id, any_value(sensor_id) AS sensor_id, min(ts_us) AS start_us, max(ts_us) AS end_us,
       count(*) AS packets, count(DISTINCT src_ip) AS sources, count(DISTINCT dst_ip) AS targets,
       list_sort(list_distinct(flatten(list(fired)))) AS rules, any_value(hit[1]) AS first_alert_us,
       count(*) FILTER (WHERE hit IS NULL OR (ts_us, packet_id) < hit) AS missed_packets
FROM z GROUP BY attack
"""
