"""Classic capture files (libpcap format) to frame rows.

Files are read with Spark's ``binaryFile`` source, one task per file; an Arrow pass
splits each file into records. Microsecond and nanosecond time stamps and both byte
orders are accepted. A file whose header is not a capture header yields no records
and one reject row naming the problem.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Magic numbers of the classic capture format: microsecond and nanosecond variants.
MAGIC_US = 0xA1B2C3D4
MAGIC_NS = 0xA1B23C4D
LINKTYPE_ETHERNET = 1

RECORD_SCHEMA = T.StructType([
    T.StructField("capture_file", T.StringType()), T.StructField("record_no", T.IntegerType()),
    T.StructField("ts_us", T.LongType()), T.StructField("wire_len", T.IntegerType()),
    T.StructField("cap_len", T.IntegerType()), T.StructField("frame", T.BinaryType()),
    T.StructField("error", T.StringType())])


def _split():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            out = {f.name: [] for f in RECORD_SCHEMA.fields}

            def add(*vals):
                for k, v in zip(out, vals):
                    out[k].append(v)

            names = rb.column("path").to_pylist()
            contents = rb.column("content")
            for i, name in enumerate(names):
                data = contents[i].as_py() or b""
                if len(data) < 24:
                    add(name, None, None, None, None, None, "short_header")
                    continue
                magic_le = struct.unpack_from("<I", data, 0)[0]
                magic_be = struct.unpack_from(">I", data, 0)[0]
                if magic_le in (MAGIC_US, MAGIC_NS):
                    order, magic = "<", magic_le
                elif magic_be in (MAGIC_US, MAGIC_NS):
                    order, magic = ">", magic_be
                else:
                    add(name, None, None, None, None, None, "bad_magic")
                    continue
                scale = 1000 if magic == MAGIC_NS else 1
                pos, rec = 24, 0
                while pos + 16 <= len(data):
                    sec, frac, incl, orig = struct.unpack_from(order + "IIII", data, pos)
                    body = data[pos + 16:pos + 16 + incl]
                    if len(body) < incl:
                        add(name, rec, None, None, None, None, "truncated_record")
                        break
                    add(name, rec, sec * 1_000_000 + frac // scale, orig, incl, body, None)
                    pos += 16 + incl
                    rec += 1
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("capture_file", pa.string()), ("record_no", pa.int32()), ("ts_us", pa.int64()),
                ("wire_len", pa.int32()), ("cap_len", pa.int32()), ("frame", pa.binary()),
                ("error", pa.string())]))

    return run


def scan_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every capture file under ``root`` (recursively), with
    ``error`` set on rows that report a file or record problem instead."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    folder = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        F.substring("path", len(folder.rstrip("/")) + 2, 1 << 30).alias("path"), "content")
    return files.mapInArrow(_split(), RECORD_SCHEMA)


def capture_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: capture_file (relative to ``root``), record_no, ts_us,
    wire_len, cap_len and frame bytes."""
    return scan_capture_files(spark, root).where(F.col("error").isNull()).drop("error")


def capture_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Files (or a file's trailing record) that could not be read, with the reason."""
    return scan_capture_files(spark, root).where(F.col("error").isNotNull()).select(
        "capture_file", "record_no", "error")
