"""Small DataFrames built by the tests, and plain sequential loops to compare with."""

from __future__ import annotations

from pyspark.sql import types as T

from trafficlens.schema import TABLES

PACKETS = TABLES["packet_log"]


def packet_rows(spark, rows: list[dict]):
    """packet_log rows from dicts; missing fields are null."""
    names = PACKETS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PACKETS)


def table(spark, name: str, rows: list[dict]):
    schema: T.StructType = TABLES[name]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sequential_windows(rows, width_us):
    """Sequential loop: (key, ts, id) rows -> {id: (anchor, window_no)}."""
    out = {}
    state = {}
    for key, ts, pid in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        anchor, n = state.get(key, (None, -1))
        if anchor is None or ts - anchor >= width_us:
            anchor, n = ts, n + 1
        state[key] = (anchor, n)
        out[pid] = (anchor, n)
    return out


def sequential_batches(rows, width_us):
    """Sequential loop: (sensor, ts, id) rows -> {id: (batch_id, anchor, is_trigger)}."""
    out = {}
    state = {}
    for key, ts, pid in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        anchor, b = state.get(key, (None, 0))
        if anchor is None:
            anchor = ts
        trig = ts - anchor >= width_us
        out[pid] = (b, anchor, trig)
        if trig:
            anchor, b = ts, b + 1
        state[key] = (anchor, b)
    return out
