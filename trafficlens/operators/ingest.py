"""Validation of shipped packet rows: the first failing check names the reason a row
goes to quarantine; good rows keep every column unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Reject reasons in the order they are checked.
INGEST_REASONS = ["unknown_sensor", "bad_timestamp", "bad_address", "bad_port", "bad_size",
                  "bad_flags", "bad_sequence", "bad_window"]

WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
IPV4_PATTERN = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def valid_wall_clock(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time."""
    return F.coalesce(c.rlike(WALL_CLOCK_PATTERN)
                      & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
                      F.lit(False))


def valid_ipv4(c: Column) -> Column:
    """Four dot-separated decimal numbers, each 0 to 255."""
    parts = [F.regexp_extract(c, IPV4_PATTERN, i).cast("int") for i in range(1, 5)]
    ok = c.rlike(IPV4_PATTERN)
    for p in parts:
        ok = ok & (p <= 255)
    return F.coalesce(ok, F.lit(False))


def in_range(c: Column, lo: int, hi: int) -> Column:
    return F.coalesce(c.between(lo, hi), F.lit(False))


def ingest_reason(known_sensor: Column) -> Column:
    """The first failing check of a packet row, null when the row is good."""
    return (F.when(~known_sensor, "unknown_sensor")
            .when(~valid_wall_clock(F.col("timestamp")), "bad_timestamp")
            .when(~(valid_ipv4(F.col("src_ip")) & valid_ipv4(F.col("dst_ip"))), "bad_address")
            .when(~(in_range(F.col("src_port"), 0, 65535) & in_range(F.col("dst_port"), 0, 65535)),
                  "bad_port")
            .when(~F.coalesce(F.col("packet_size") >= 1, F.lit(False)), "bad_size")
            .when(~in_range(F.col("tcp_flags"), 0, 255), "bad_flags")
            .when(~(in_range(F.col("seq"), 0, 4294967295) & in_range(F.col("ack"), 0, 4294967295)),
                  "bad_sequence")
            .when(~in_range(F.col("window"), 0, 65535), "bad_window"))


def with_reason(packet_rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every row with ``reason`` (null for good rows).

    The sensor lookup is a left join against the sensor registry, a dimension of a
    few rows that Spark broadcasts after checking its size.
    """
    known = sensors.select(F.col("sensor_id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    joined = packet_rows.join(known, packet_rows["sensor_id"] == known["_sid"], "left")
    out = joined.withColumn("reason", ingest_reason(F.coalesce(F.col("_known"), F.lit(False))))
    return out.drop("_sid", "_known")


def classify_packets(packet_rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per packet_id with ``reason`` (null for good rows)."""
    return with_reason(packet_rows, sensors).dropDuplicates(["packet_id"])
