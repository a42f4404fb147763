"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from trafficlens.schema import TABLES

FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Parts of a shuffle, at least, before small ones are joined.
SHUFFLE_PARTS = 512
JOINED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Small parts are joined up to this size. Sorted rows take some thirty times as much memory.
PART_BYTES = "16m"
#: Lines of a text file are counted in such stretches.
RUN_LINES = 1 << 16


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a parquet file or folder named
    ``<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def plain_path(path: Column) -> Column:
    """A file's path as it was named, from the encoded form that the text readers report."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def prepare(spark: SparkSession) -> None:
    """Session settings the jobs depend on: UTC session time (day and hour buckets are
    computed in UTC), JSON duplicate keys resolved to the last value, and shuffles cut so fine that
    a task's share stays small on large tables. Adaptive execution joins the parts of small ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get(FIRST_PARTS, None) is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(FIRST_PARTS, str(max(parts, SHUFFLE_PARTS)))
    if spark.conf.get(JOINED_BYTES, None) is None:
        spark.conf.set(JOINED_BYTES, PART_BYTES)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all text files under ``root``: ``path``, ``line_no`` (from 1), ``text``
    and ``run``, which is the same for at most ``RUN_LINES`` lines of one file that follow each other
    and grows from one such stretch to the next.

    Large files are read in parts, by several tasks. A part numbers its own lines; the lines before
    it are counted run by run.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    # Ids count on within a task, and a task reads each part of a file from its start to its end.
    lines = files.select(plain_path(F.input_file_name()).alias("path"), F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_id"), F.col("value").alias("text"))
    lines = lines.withColumn("run", F.struct("_start", F.floor(F.col("_id") / RUN_LINES).alias("part")))
    runs = lines.groupBy("path", "run").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("path").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("path", "run", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return lines.join(runs, ["path", "run"]).select(
        "path", "run", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "text")


def known_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the Parquet table at ``path``; none if there is no table yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, key: str | list[str]) -> None:
    """Append the rows whose ``key`` the Parquet table at ``path`` doesn't hold yet, so that a job
    can run again over old and new input. The first call makes the table. One writer at a time."""
    known = known_rows(rows.sparkSession, path, rows.schema).select(key)
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
