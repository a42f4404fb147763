"""Byte-level BPE for texts of any length, through overlapping chunks.

Most texts are one chunk and are encoded where they lie. A longer text is cut into chunks that
overlap, and Spark deals these over all tasks. Every chunk is split into pre-tokens from its own
start, wherever that falls. Splitting has no memory: once two neighbours share a border inside
their overlap, they agree from there on. There the text is cut into pieces, which are encoded
apart from each other.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from trafficlens.llm.frames import SLICE_BYTES, append_columns, cut_rows, keep_table

#: The split pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRETOKEN = regex.compile(PATTERN)
#: Characters that a chunk adds to the text, and those it shares with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Characters after a border that may still decide where it lies (the longest contraction).
AHEAD = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 text and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file, under a megabyte as a rule, to the workers."""
    return spark.sparkContext.broadcast({"ranks": read_ranks(path)})


def worker_encoding(shared: Broadcast):
    """This worker's encoding, built once and kept from task to task."""
    kept = shared.value
    if "encoding" not in kept:
        import tiktoken

        kept["encoding"] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=kept["ranks"], special_tokens={})
    return kept["encoding"]


def borders(text: str) -> list[int]:
    """Where the pre-tokens of a text start, and its end."""
    return [0, *(m.end() for m in PRETOKEN.finditer(text))]


def cut_chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``key``, ``part``, ``last`` and ``piece`` (the chunk with its overlap) of every text."""
    schema = T.StructType.fromDDL("key string, part int, last boolean, piece string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                text = value.as_py()
                for part, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pydict({
                        "key": [key.as_py()], "part": pa.array([part], pa.int32()),
                        "last": [at + chunk >= len(text)], "piece": [text[at:at + chunk + overlap]]})

    return texts.select("key", "text").mapInArrow(run, schema)


def mark_borders(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Split every chunk into pre-tokens. ``head`` holds its borders in the part it shares with the
    chunk before, ``tail`` those in the part it shares with the next one, both counted from the
    start of that part."""
    schema = T.StructType.fromDDL("key string, part int, head array<int>, tail array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for value in batch.column(2):
                text = value.as_py()
                at = np.array(borders(text), np.int32)
                heads.append(at[at <= overlap])
                tails.append(at[(at >= chunk) & (at <= len(text) - AHEAD)] - chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(heads, pa.list_(pa.int32())),
                 pa.array(tails, pa.list_(pa.int32()))], names=schema.names)

    return chunks.select("key", "part", "piece").mapInArrow(run, schema)


def stitch(chunks: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``key``, ``part`` and ``piece``: the texts cut at borders that neighbouring chunks share.

    Where none is shared, one pre-token covers the whole overlap. It is a run of one class of
    characters, which ends at the same place from wherever in it one starts, so that the chunk's
    later borders hold; the chunk itself continues the piece before it.
    """
    text = Window.partitionBy("key").orderBy("part")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(text)))
    starts = mark_borders(chunks, chunk, overlap).select(
        "key", "part", F.when(F.col("part") == 0, 0).otherwise(shared).alias("start"))
    spans = starts.select("key", "part", F.coalesce("start", F.lit(0)).alias("start"),
                          F.coalesce(F.lead("start").over(text), F.lit(0)).alias("over"),
                          F.count("start").over(text).alias("stitched"))
    end = F.when(F.col("last"), F.char_length("piece")).otherwise(F.col("over") + chunk)
    kept = chunks.join(spans, ["key", "part"]).select(
        "key", "stitched", "part", F.substring("piece", F.col("start") + 1, end - F.col("start")).alias("piece"))
    ordered = F.array_sort(F.collect_list(F.struct("part", "piece")))
    return kept.groupBy("key", F.col("stitched").alias("part")).agg(
        F.concat_ws("", F.transform(ordered, lambda x: x["piece"])).alias("piece"))


def _encoder(shared: Broadcast):
    def make():
        encoding = worker_encoding(shared)

        def compute(texts: pa.Array) -> list:
            ids = [np.array(encoding.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids))]

        return compute

    return make


def encode(docs: DataFrame, ranks: str, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Append ``ids``, the token ids of the whole text as an array of integers.

    ``ranks`` is the path of a rank file of the tiktoken library. A null text counts as empty, an
    empty one has no ids. Copies of a long text are encoded once. All other columns stay, but one
    named ``ids`` is replaced.
    """
    shared = share_ranks(docs.sparkSession, ranks)
    long = F.coalesce(F.octet_length(text) > chunk, F.lit(False))
    short = append_columns(docs.where(~long), "ids array<int>", _encoder(shared), text)
    keyed = docs.where(long).withColumn("_text_key", F.sha2(F.col(text).cast("binary"), 256))
    texts = keyed.select(F.col("_text_key").alias("key"), F.col(text).alias("text"))
    chunks = keep_table(cut_chunks(texts, chunk, overlap).dropDuplicates(["key", "part"]), "text-chunks")
    pieces = append_columns(stitch(chunks, chunk, overlap), "ids array<int>", _encoder(shared), "piece")
    whole = pieces.groupBy(F.col("key").alias("_text_key")).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda x: x["ids"])).alias("_ids"))
    kept = [f"`{c}`" for c in short.columns[:-1]]
    return short.unionByName(keyed.join(whole, "_text_key").select(*kept, F.col("_ids").alias("ids")))


def decode(tokens: DataFrame, ranks: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Append ``name``: the bytes that an array of ids stands for, one token's after another's. They
    form valid UTF-8 if the ids are those of a whole text. Ids without a token are an error; null
    counts as no ids."""
    shared = share_ranks(tokens.sparkSession, ranks)
    kept = tokens.select(*[f"`{c}`" for c in tokens.columns if c.lower() != name.lower()])
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.BinaryType())])
    place = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value["ranks"]
        token = np.empty(max(known.values(), default=-1) + 1, object)
        for value, rank in known.items():
            token[rank] = value
        for batch in batches:
            sizes = batch.column(place).value_lengths().fill_null(0).to_numpy()
            for start, stop in cut_rows(np.cumsum([0, *sizes]), SLICE_BYTES // 4):
                part = batch.slice(start, stop - start)
                texts = [b"".join(token[x.values.to_numpy()]) if x.is_valid else b"" for x in part.column(place)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return kept.mapInArrow(run, schema)


def listed(ids: Column) -> Column:
    """Token ids as decimal numbers joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))
