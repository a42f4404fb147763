"""Hard negatives: for an anchor and a row like it, the rows of other labels that score nearly as
high.

Candidates are laid out along a Hilbert curve and written as Parquet blocks, each with the range
of every dimension (its zone map). From the ranges follow bounds for the product of an anchor and
any row of a block. Only blocks whose bounds reach into the scores still wanted are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from trafficlens.session import checkpoint_dir

#: Rows in a block. A larger table gets larger blocks, not more of them than the driver can rate.
BLOCK_ROWS, MOST_BLOCKS = 4096, 4096
#: Dimensions that the curve runs through and bits for each.
CURVE_DIMENSIONS, CURVE_BITS = 64, 4
#: Anchors whose windows are searched together, from whole blocks: what is sent to the workers.
ANCHORS = 8192
#: One block in so many is read first. What it holds raises the scores wanted from the others.
FIRST = 32
#: Scores held at once in a task.
SCORES = 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places of grid cells (rows of ``bits``-bit coordinates) along a Hilbert curve, as texts of
    bytes that sort like them. Uses J. Skilling's transform (2004), for all rows at once."""
    x = cells.T.astype(np.uint8 if bits <= 8 else np.uint32)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            is_set = (axis >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (x[0] ^ axis) & below).astype(x.dtype)
            x[0] ^= np.where(is_set, below, swapped).astype(x.dtype)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(x.dtype)
    x ^= flips
    levels = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [key.tobytes() for key in np.packbits(levels.reshape(-1, x.shape[1]), axis=0).T]


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of vectors of one size as a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def usable_rows(vectors: DataFrame, scale: int, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers of the rows that take part."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(value) > 0) & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def write_blocks(rows: DataFrame, path: str) -> None:
    """Write rows as blocks along the curve, in folders named for vector size and block."""
    schema = T.StructType([*rows.schema.fields, T.StructField("curve", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = matrix(part.column(2))[:, :CURVE_DIMENSIONS].astype(np.float64)
                x /= np.maximum(np.abs(x).max(axis=1, keepdims=True), 1)
                cells = np.minimum((x + 1) * (1 << CURVE_BITS - 1), (1 << CURVE_BITS) - 1)
                keys = pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, keys], names=schema.names)

    count = rows.count()
    blocks = -(-count // max(BLOCK_ROWS, -(-count // MOST_BLOCKS))) or 1
    # The id in the order also spreads many copies of one vector over several blocks.
    laid = rows.mapInArrow(run, schema).withColumn("size", F.size("vector")).repartitionByRange(
        blocks, "size", "curve", "id").drop("curve")
    laid.withColumn("block", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).write.partitionBy(
        "size", "block").parquet(path)


@dataclass
class Zones:
    """Vector size, number and range of each dimension of every block."""

    size: np.ndarray
    block: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]


def read_zones(blocks: DataFrame) -> Zones:
    ranges = blocks.select("size", "block", F.posexplode("vector")).groupBy("size", "block", "pos").agg(
        F.min("col").alias("low"), F.max("col").alias("high")).toArrow().sort_by(
        [("size", "ascending"), ("block", "ascending"), ("pos", "ascending")])
    size, block, pos, low, high = (ranges.column(i).to_numpy() for i in range(5))
    starts = np.flatnonzero(pos == 0)
    return Zones(size[starts], block[starts], np.split(low, starts[1:]), np.split(high, starts[1:]))


@dataclass
class Wanted:
    """Windows of scores, of which each asks for the best rows between ``low`` and ``high``: of the
    label of its anchor or of all others. ``anchor`` is the row number in ``vectors``."""

    vectors: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def reach(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Windows that rows in these ranges may fall into: with interval arithmetic, each
        dimension adds at least and at most its product with one end of the range."""
        a, b = self.vectors * low.astype(np.float64), self.vectors * high.astype(np.float64)
        least, most = np.minimum(a, b).sum(axis=1), np.maximum(a, b).sum(axis=1)
        slack = 1e-9 * np.maximum(np.abs(least), np.abs(most)) + 1e-9  # for rounding, in very large products
        return np.flatnonzero(((most + slack)[self.anchor] >= self.low) & ((least - slack)[self.anchor] <= self.high))


def products(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products of whole-number vectors: in floating point where that is exact, as it is faster."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * rows.shape[1]
    if largest < 1 << 53:
        return (rows.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return rows @ vectors.T


def best_in_batch(part: pa.RecordBatch, wanted: Wanted, windows: np.ndarray, most: int) -> Iterator[list[np.ndarray]]:
    """Window, id, row and score of the best rows of a batch for each window, ``most`` at most.
    Raises the windows' lower ends to what is found."""
    ids, labels, numbers = (part.column(name).to_numpy() for name in ("id", "label", "row"))
    vectors = matrix(part.column("vector"))
    step = max(1, SCORES // len(ids))
    for at in range(0, len(windows), step):
        some = windows[at:at + step]
        anchors, column = np.unique(wanted.anchor[some], return_inverse=True)
        scores = products(vectors, wanted.vectors[anchors])
        fits = (labels[:, None] == wanted.labels[anchors]) == wanted.same_label
        fits &= numbers[:, None] != wanted.rows[anchors]
        scores, fits = scores[:, column], fits[:, column]
        fits &= (scores >= wanted.low[some]) & (scores <= wanted.high[some])
        full = np.flatnonzero(fits.sum(axis=0) >= most)
        if len(full):
            lowest = np.iinfo(np.int64).min
            ranked = np.partition(np.where(fits[:, full], scores[:, full], lowest), len(ids) - most, axis=0)
            wanted.low[some[full]] = ranked[len(ids) - most]
            fits[:, full] &= scores[:, full] >= wanted.low[some[full]]
        row, window = np.nonzero(fits)
        score = scores[row, window]
        order = np.lexsort((numbers[row], ids[row], -score, window))
        row, window, score = row[order], window[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(window, window)
        row, window, score = row[rank < most], window[rank < most], score[rank < most]
        yield [some[window], ids[row], numbers[row], score]


def search(blocks: DataFrame, zones: Zones, wanted: Wanted, most: int) -> DataFrame:
    """``window``, ``id``, ``score`` and ``rank`` (from 1) of the best rows for every window, the
    smaller id first where scores are equal."""
    size = wanted.vectors.shape[1]
    same_size = np.flatnonzero(zones.size == size)
    schema = "window long, id long, row long, score long"
    best = Window.partitionBy("window").orderBy(F.desc("score"), "id", "row")

    def read(places: np.ndarray) -> DataFrame:
        """The best rows among those of the blocks that a window can reach into."""
        reached = {int(zones.block[i]): wanted.reach(zones.low[i], zones.high[i]) for i in places}
        reached = {block: windows for block, windows in reached.items() if len(windows)}
        shared = blocks.sparkSession.sparkContext.broadcast((replace(wanted, low=wanted.low.copy()), {
            int(zones.block[i]): (zones.low[i], zones.high[i]) for i in places}))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, ranges = shared.value
            asked = replace(asked, low=asked.low.copy())
            for batch in batches:
                for block in pa.compute.unique(batch.column("block")).to_pylist():
                    part = batch.filter(pa.compute.equal(batch.column("block"), block))
                    for found in best_in_batch(part, asked, asked.reach(*ranges[block]), most):
                        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found],
                                                         ["window", "id", "row", "score"])

        chosen = blocks.where((F.col("size") == size) & F.col("block").isin(list(reached)))
        return chosen.select("id", "label", "vector", "row", "block").mapInArrow(run, schema).withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= most)

    first = read(same_size[::FIRST]).toArrow()
    window, score, rank = (first.column(name).to_numpy() for name in ("window", "score", "rank"))
    wanted.low[window[rank == most]] = score[rank == most]
    known = blocks.sparkSession.createDataFrame(first.drop_columns("rank").cast(pa.schema(
        [(name, pa.int64()) for name in ("window", "id", "row", "score")])), schema)
    rest = read(np.delete(same_size, np.s_[::FIRST])).drop("rank")
    return known.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def anchor_groups(counts: dict[tuple[int, int], int]) -> Iterator[tuple[int, list[int]]]:
    """Blocks whose anchors are searched together, given the anchors in each (size, block)."""
    group, held, last = [], 0, None
    for (size, block), n in sorted(counts.items()):
        if group and (size != last or held + n > ANCHORS):
            yield last, group
            group, held = [], 0
        group, held, last = [*group, block], held + n, size
    if group:
        yield last, group


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``: for every anchor and each of its best ``positives`` rows of the same label,
    the best ``negatives`` rows of other labels whose score is ``least`` to ``most`` percent of the
    positive's.

    ``anchors`` is a condition on ``id`` that chooses the rows to search for. The score of two rows
    is the product of their vectors, each component times ``scale`` and rounded down; it must fit a
    64-bit integer. Equal scores rank by the smaller id. Rows without an id or label, or with an
    empty vector or a component that is null or not finite, take no part; vectors of different
    sizes don't meet. Rows that share an id are rows of their own.
    """
    spark = vectors.sparkSession
    path = f"{checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    rows = usable_rows(vectors, scale, key, vector, label)
    write_blocks(rows, f"{path}/blocks")
    blocks = spark.read.schema(T.StructType([*rows.schema.fields, *T.StructType.fromDDL(
        "row long, size int, block int")])).parquet(f"{path}/blocks")
    asking = blocks.where(anchors)
    counts = {(r["size"], r["block"]): r["count"] for r in asking.groupBy("size", "block").count().collect()}
    zones = read_zones(blocks) if counts else None
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/found/group=-1")
    for number, (size, group) in enumerate(anchor_groups(counts)):
        held = asking.where((F.col("size") == size) & F.col("block").isin(group)).select("id", "label", "row", "vector").toArrow()
        ids, labels, numbers = (held.column(i).to_numpy() for i in range(3))
        any_score = np.full(len(ids), np.iinfo(np.int64).max)
        alike = Wanted(matrix(held.column(3).combine_chunks()), labels, numbers, np.arange(len(ids)),
                       -any_score, any_score, same_label=True)
        found = search(blocks, zones, alike, positives).toArrow()
        anchor, positive, score = (found.column(name).to_numpy() for name in ("window", "id", "score"))
        other = replace(alike, anchor=anchor, low=-(-least * score // 100), high=most * score // 100, same_label=False)
        pairs = spark.createDataFrame(pa.table({
            "window": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        search(blocks, zones, other, negatives).join(pairs, "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{path}/found/group={number}")
    return spark.read.schema(schema).parquet(f"{path}/found/*")
