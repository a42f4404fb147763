"""Shared helpers of the corpus operators: reading, appending computed columns to Arrow
batches, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from trafficlens.session import checkpoint_dir
from trafficlens.sources.tables import table_path

#: Text handled at once inside a task. A single longer document is handled on its own.
SLICE_BYTES = 4 << 20


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later steps reuse it
    without computing it again, and it survives lost executors."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder_of_id(divisor: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``divisor``: the fold a document belongs to. A null
    id is in no fold (-1)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor, F.lit(-1))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def row_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows of a column into runs of at most ``limit`` bytes, one row at least."""
    return cut_rows(text_buffers(texts)[1], limit)


def cut_rows(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows, of which row r reaches from ``offsets[r]`` to ``offsets[r + 1]``, into runs of at
    most ``limit``, one row at least."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def append_columns(df: DataFrame, fields: str, make: Callable[[], Callable[[pa.Array], list]],
                   text: str = "text") -> DataFrame:
    """Append columns computed from the column ``text``.

    ``make`` runs once in each task and returns the function that turns a string array into
    one array (or list) for each of ``fields``, a DDL string. Columns of ``df`` that have the
    name of a new column are replaced; every other column passes through unchanged.
    """
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    if text.lower() in names:
        raise ValueError(f"the text column cannot be replaced: {text}")
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    schema = T.StructType([*kept.schema.fields, *new.fields])
    place = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new]
        compute = make()
        for batch in batches:
            for start, stop in row_slices(batch.column(place)):
                part = batch.slice(start, stop - start)
                made = [pa.array(x, t) if not isinstance(x, pa.Array) else x.cast(t)
                        for x, t in zip(compute(part.column(place)), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=schema.names)

    return kept.mapInArrow(run, schema)
