"""Token ids as ORC files: one row for each document, in order of the ids.

ORC stores the ids with integer run-length encoding in stripes that tasks read on their own. Row
indexes and Bloom filters on the document id let a reader skip all stripes and row groups that
cannot hold a wanted document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from trafficlens.llm.bpe import encode_pieces, share_vocabulary, worker_encoder

STRIPE_BYTES = 16 << 20
ROWS_IN_INDEX = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write ``key``, ``file_no`` and ``ids`` of every document to ``files`` ORC files at ``path``.

    File k holds smaller keys than file k + 1, and the rows of a file are in ascending order;
    null keys come first. ``end_id`` follows the ids of each text; a null text is only that.
    The texts are dealt out before they are encoded, as they are smaller than their ids.
    """
    shared = share_vocabulary(docs.sparkSession, tokenizer)
    end = int(end_id).to_bytes(4, "little")
    dealt = (docs.select(F.col(key), F.col(text).alias("_text")).repartitionByRange(files, key)
             .withColumn("file_no", F.spark_partition_id()).sortWithinPartitions(key))
    schema = T.StructType([dealt.schema[key], T.StructField("file_no", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def encode(batches):
        encoder = worker_encoder(shared)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                made = [b"".join(encode_pieces(encoder, t.as_py() or "")) + end for t in part.column(1)]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in made])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(made), "<i4"))
                ids = pa.ListArray.from_arrays(
                    pa.array(offsets), values, type=pa.list_(pa.field("element", pa.int32(), nullable=False)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), ids], names=schema.names)

    (dealt.mapInArrow(encode, schema).write
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", ROWS_IN_INDEX)
     .option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", 0.01)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of
    the ids as little-endian 32-bit integers) of every document in the files at ``path``.

    Rows with equal keys follow each other in the order of their checksums.
    """
    stored = spark.read.orc(path)
    schema = T.StructType([stored.schema[key], T.StructField("file_no", T.IntegerType(), False),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def measure(batches):
        for batch in batches:
            ids = batch.column(2)
            ends = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(crc, pa.int64())], names=schema.names)

    within = (Window.partitionBy("file_no").orderBy(key, "ids_crc32", "n_tokens")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = stored.select(key, "file_no", "ids").mapInArrow(measure, schema).withColumn(
        "ahead", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    # A file's length comes from the same ordered rows, so that Spark reads the ids once for both.
    files = rows.groupBy("file_no").agg(F.max(F.col("ahead") + F.col("n_tokens")).alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, "file_no").select(
        key, (F.col("offset") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")


def files_for(docs: DataFrame) -> int:
    """Files for a table of documents: twice its input splits, as tokens take more memory to
    write than text to read, and never fewer than one."""
    return max(1, 2 * docs.rdd.getNumPartitions())
