"""The agent's one-minute CSV logs (``<sensor_id>/<batch_name>.csv``) to packet rows.

Files are read whole (one task per file, a minute of one sensor's traffic) so every
line keeps its number. Types are never inferred: a file whose first line is not the
exact header is rejected whole; a data line is good only with exactly ten non-empty
comma-separated fields whose numbers are plain decimals in range. Bad lines go to a
quarantine with file, line number and raw text.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficlens.schema import PACKET_FIELD_TYPES, PACKET_FIELDS
from trafficlens.sources.tables import plain_path

HEADER = ",".join(PACKET_FIELDS)
_INT = r"^-?[0-9]+$"


def _typed(field, name):
    t = PACKET_FIELD_TYPES[name].simpleString()
    if t == "string":
        return field
    return F.when(field.rlike(_INT), field.try_cast(t))


def scan_csv_logs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, quarantine, rejected files) for every ``*.csv`` under ``root``."""
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").text(root, wholetext=True)
             .select(plain_path(F.input_file_name()).alias("path"), "value"))
    parts = F.split(F.col("path"), "/")
    files = files.select(
        F.element_at(parts, -2).alias("sensor_id"),
        F.regexp_replace(F.element_at(parts, -1), r"\.csv$", "").alias("batch_name"),
        F.split(F.col("value"), "\n", -1).alias("lines"))
    ok_header = F.element_at(F.col("lines"), 1) == F.lit(HEADER)
    rejected = files.where(~ok_header).select("sensor_id", "batch_name", F.lit("bad_header").alias("reason"))
    lines = files.where(ok_header).select(
        "sensor_id", "batch_name", F.size("lines").alias("_n"),
        F.posexplode("lines").alias("_i", "raw"))
    # The text after the final newline is not a line.
    lines = lines.where((F.col("_i") > 0) & ~((F.col("_i") == F.col("_n") - 1) & (F.col("raw") == "")))
    lines = lines.withColumn("line_no", (F.col("_i") + 1).cast("int")).withColumn(
        "_f", F.split(F.col("raw"), ",", -1))
    typed = lines.select("sensor_id", "batch_name", "line_no", "raw", "_f",
                         *[_typed(F.col("_f")[i], n).alias(n) for i, n in enumerate(PACKET_FIELDS)])
    good = F.size("_f") == len(PACKET_FIELDS)
    for n in PACKET_FIELDS:
        good = good & F.col(n).isNotNull() & (F.col(n).cast("string") != "")
    typed = typed.withColumn("_good", F.coalesce(good, F.lit(False)))
    rows = typed.where("_good").select("sensor_id", "batch_name", "line_no", *PACKET_FIELDS)
    quarantine = typed.where(~F.col("_good")).select(
        F.concat_ws("/", "sensor_id", F.concat("batch_name", F.lit(".csv"))).alias("file"), "line_no", "raw")
    return rows, quarantine, rejected
