"""The capture agent's console output back into alert rows.

A console file holds, per packet, a trace line ``[time] src:sport -> dst:dport``,
then its alert lines ``ALERT <rule> Source=<ip> <metric>=<n>``, then a separator.
Every line keeps its number, and each alert line is tied to the nearest trace line above
it. Large files are read in parts, so that none has to fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficlens.sources.tables import numbered_lines

TRACE = r"^\[([^\]]*)\] "
ALERT = r"^ALERT (\S+) Source=(\S+) (\S+)=(-?[0-9]+)$"


def parse_consoles(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert line: sensor_id (file name without extension), line_no,
    trace_line_no, timestamp of that trace line, src_ip, rule, metric, value."""
    lines = numbered_lines(spark, root).where(F.col("text").rlike(TRACE) | F.col("text").rlike(ALERT))
    trace = F.when(F.col("text").rlike(TRACE), F.struct(
        "line_no", F.regexp_extract("text", TRACE, 1).alias("timestamp")))
    lines = lines.withColumn("_trace", trace)
    # The trace line above stands in the same run of lines, or is the last one of the runs before.
    earlier = Window.partitionBy("path").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = lines.groupBy("path", "run").agg(F.max("_trace").alias("_last")).select(
        "path", "run", F.max("_last").over(earlier).alias("_earlier"))
    above = Window.partitionBy("path", "run").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_above", F.last("_trace", ignorenulls=True).over(above))
    alerts = lines.where(F.col("text").rlike(ALERT)).join(runs, ["path", "run"]).withColumn(
        "_above", F.coalesce("_above", "_earlier"))
    return alerts.select(
        F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.[^.]*$", "").alias("sensor_id"), "line_no",
        F.col("_above.line_no").alias("trace_line_no"), F.col("_above.timestamp").alias("timestamp"),
        F.regexp_extract("text", ALERT, 2).alias("src_ip"), F.regexp_extract("text", ALERT, 1).alias("rule"),
        F.regexp_extract("text", ALERT, 3).alias("metric"),
        F.regexp_extract("text", ALERT, 4).cast("long").alias("value"))
