"""Anchored windows, computed exactly and in parallel.

Several of the agent's rules use a window that a packet *opens* and that the first
packet at least ``width`` later replaces: the per-source one-second detection window
and the per-sensor one-minute upload batch. Each anchor depends on the previous one,
so no fixed window frame expresses it, and a plain sequential scan puts a whole key
(an attacker is the hot key by definition) into one task.

The scan here splits every key by time instead:

* Time is cut into aligned slots of ``width``. A slot holds at most one anchor,
  because the next anchor is at least ``width`` after the previous one.
* The state carried from slot to slot is a threshold offset ``e``: the next anchor
  is the first time in the slot with offset ``>= e`` (``e = 0`` after a slot without
  an anchor). A slot therefore acts as a step function of ``e`` defined by its
  sorted distinct offsets.
* Step functions compose. Slots are grouped into blocks of ``BLOCK_SLOTS`` and each
  block's composed function is built in parallel; a per-key sweep over the (few)
  block functions gives every block its entry state; each block then evaluates its
  slots in parallel.

Every group is bounded: a slot holds the distinct offsets of one key in one window
length, and the per-key sweep sees one function per block of time, not per packet.
The result is exact, whatever the skew. It is the same answer as the sequential
definition: order packets by (time, id); the key's first packet is the first anchor;
a packet at least ``width`` after the current anchor becomes the new anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

BLOCK_SLOTS = 64
_NONE = np.iinfo(np.int64).min
_EMPTY = np.zeros(0, dtype=np.int64)


class _Step:
    """Piecewise-constant function of the entry threshold.

    For entry ``e`` the piece is ``i = searchsorted(breaks, e, 'left')``; it yields
    the exit threshold ``outs[i]``, the number of anchors opened ``cnts[i]`` and the
    last anchor opened ``lasts[i]`` (``_NONE`` when none).
    """

    __slots__ = ("breaks", "outs", "cnts", "lasts")

    def __init__(self, breaks, outs, cnts, lasts):
        self.breaks, self.outs, self.cnts, self.lasts = breaks, outs, cnts, lasts

    @staticmethod
    def slot(base: int, offs: np.ndarray) -> "_Step":
        k = len(offs)
        return _Step(offs, np.append(offs, 0), np.append(np.ones(k, np.int64), 0),
                     np.append(offs + base, _NONE))

    def then(self, g: "_Step") -> "_Step":
        idx = np.searchsorted(g.breaks, self.outs, side="left")
        outs = g.outs[idx]
        cnts = self.cnts + g.cnts[idx]
        gl = g.lasts[idx]
        lasts = np.where(gl != _NONE, gl, self.lasts)
        return _Step(self.breaks, outs, cnts, lasts)._merged()

    def _merged(self) -> "_Step":
        if len(self.breaks) == 0:
            return self
        diff = ((self.outs[1:] != self.outs[:-1]) | (self.cnts[1:] != self.cnts[:-1])
                | (self.lasts[1:] != self.lasts[:-1]))
        if diff.all():
            return self
        keep = np.append(diff, True)
        return _Step(self.breaks[diff], self.outs[keep], self.cnts[keep], self.lasts[keep])

    def at(self, e: int) -> tuple[int, int, int]:
        i = int(np.searchsorted(self.breaks, e, side="left"))
        return int(self.outs[i]), int(self.cnts[i]), int(self.lasts[i])


_GAP = _Step(_EMPTY, np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, _NONE))


def _np(col: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    return col.to_numpy(zero_copy_only=False)


def _list_parts(col) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    offsets = col.offsets.to_numpy()
    values = col.values.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    return values, offsets


def _i64_list(rows: list[np.ndarray]) -> pa.Array:
    if not rows:
        return pa.array([], type=pa.list_(pa.int64()))
    lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
    offsets = np.zeros(len(rows) + 1, dtype=np.int64)  # too large for a batch: an error below
    np.cumsum(lengths, out=offsets[1:])
    values = np.concatenate(rows) if lengths.sum() else _EMPTY
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def _nullable(values: list[int]) -> pa.Array:
    arr = np.asarray(values, dtype=np.int64)
    return pa.array(arr, type=pa.int64(), mask=arr == _NONE)


def _block_functions(keys: list[str], width: int):
    """mapInArrow body: rows (keys, blk, slot, offs) sorted by keys, blk, slot ->
    one composed step function per (keys, blk)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur_key = None
        fn = None
        expected = 0
        out_keys: list[list] = [[] for _ in keys]
        out_blk, out_b, out_o, out_c, out_l = [], [], [], [], []

        def finish():
            nonlocal fn
            blk = cur_key[-1]
            if expected != (blk + 1) * BLOCK_SLOTS:
                fn = fn.then(_GAP)
            for j in range(len(keys)):
                out_keys[j].append(cur_key[j])
            out_blk.append(blk)
            out_b.append(fn.breaks)
            out_o.append(fn.outs)
            out_c.append(fn.cnts)
            out_l.append(fn.lasts)

        def flush():
            arrays = [pa.array(v) for v in out_keys] + [
                pa.array(out_blk, pa.int64()), _i64_list(out_b), _i64_list(out_o),
                _i64_list(out_c), _i64_list(out_l)]
            names = keys + ["blk", "breaks", "outs", "cnts", "lasts"]
            for lst in out_keys:
                lst.clear()
            for lst in (out_blk, out_b, out_o, out_c, out_l):
                lst.clear()
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for rb in batches:
            if rb.num_rows == 0:
                continue
            kcols = [_np(rb.column(k)) for k in keys] + [_np(rb.column("blk"))]
            slots = _np(rb.column("slot"))
            values, offsets = _list_parts(rb.column("offs"))
            for r in range(rb.num_rows):
                key = tuple(c[r] for c in kcols)
                if key != cur_key:
                    if cur_key is not None:
                        finish()
                    cur_key = key
                    fn = None
                    expected = int(key[-1]) * BLOCK_SLOTS
                s = int(slots[r])
                step = _Step.slot(s * width, values[offsets[r]:offsets[r + 1]])
                if s != expected:
                    fn = _GAP if fn is None else fn.then(_GAP)
                fn = step if fn is None else fn.then(step)
                expected = s + 1
            if out_blk:
                yield flush()
        if cur_key is not None:
            finish()
        if out_blk:
            yield flush()

    return run


def _sweep(keys: list[str]):
    """mapInArrow body: block functions sorted by keys, blk -> entry state of each
    block: threshold ``e``, anchors before it ``c``, last anchor before it, and the
    key's total number of anchors. One key's rows are held until the key ends; there
    is one row per block of time, not per packet."""

    names = keys + ["blk", "entry", "n_before", "last_before", "n_total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur = None
        pending: list[tuple] = []
        prev_blk = prev_fn = None
        e = c = 0
        last = _NONE
        out: list[list] = [[] for _ in names]

        def close_key():
            if not pending:
                return
            x, n, lst = prev_fn.at(e)
            total = c + n
            for row in pending:
                for j, v in enumerate(row):
                    out[j].append(v)
                out[-1].append(total)
            pending.clear()

        def flush():
            arrays = [pa.array(out[j]) for j in range(len(keys))] + [
                pa.array(out[len(keys)], pa.int64()), pa.array(out[len(keys) + 1], pa.int64()),
                pa.array(out[len(keys) + 2], pa.int64()), _nullable(out[len(keys) + 3]),
                pa.array(out[len(keys) + 4], pa.int64())]
            for lst in out:
                lst.clear()
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for rb in batches:
            if rb.num_rows == 0:
                continue
            kcols = [_np(rb.column(k)) for k in keys]
            blks = _np(rb.column("blk"))
            parts = [_list_parts(rb.column(n)) for n in ("breaks", "outs", "cnts", "lasts")]
            for r in range(rb.num_rows):
                key = tuple(col[r] for col in kcols)
                blk = int(blks[r])
                if key != cur:
                    close_key()
                    cur = key
                    e, c, last = 0, 0, _NONE
                else:
                    x, n, lst = prev_fn.at(e)
                    c += n
                    if lst != _NONE:
                        last = lst
                    e = x if blk == prev_blk + 1 else 0
                fn = _Step(*(v[o[r]:o[r + 1]].copy() for v, o in parts))
                pending.append((*key, blk, e, c, last))
                prev_blk, prev_fn = blk, fn
            if out[0]:
                yield flush()
        close_key()
        if out[0]:
            yield flush()

    return run


def _evaluate(keys: list[str], width: int, with_ties: bool):
    """mapInArrow body: slots with their block's entry state, sorted by keys, blk,
    slot -> the anchor of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur = None
        e = c = 0
        last = _NONE
        expected = 0
        for rb in batches:
            if rb.num_rows == 0:
                continue
            kcols = [_np(rb.column(k)) for k in keys] + [_np(rb.column("blk"))]
            slots = _np(rb.column("slot"))
            entry = _np(rb.column("entry"))
            nb = _np(rb.column("n_before"))
            lb = rb.column("last_before")
            lb_valid = lb.is_valid().to_numpy(zero_copy_only=False)
            lb_vals = lb.fill_null(0).to_numpy(zero_copy_only=False)
            values, offsets = _list_parts(rb.column("offs"))
            if with_ties:
                tvalues, _ = _list_parts(rb.column("ties"))
            out_a, out_p, out_n, out_t = [], [], [], []
            for r in range(rb.num_rows):
                key = tuple(col[r] for col in kcols)
                s = int(slots[r])
                if key != cur:
                    cur = key
                    e = int(entry[r])
                    c = int(nb[r])
                    last = int(lb_vals[r]) if lb_valid[r] else _NONE
                    expected = int(key[-1]) * BLOCK_SLOTS
                if s != expected:
                    e = 0
                d = values[offsets[r]:offsets[r + 1]]
                i = int(np.searchsorted(d, e, side="left"))
                out_p.append(last)
                out_n.append(c)
                if i < len(d):
                    anchor = s * width + int(d[i])
                    out_a.append(anchor)
                    out_t.append(int(tvalues[offsets[r] + i]) if with_ties and c > 0 else _NONE)
                    e = int(d[i])
                    c += 1
                    last = anchor
                else:
                    out_a.append(_NONE)
                    out_t.append(_NONE)
                    e = 0
                expected = s + 1
            arrays = [rb.column(k) for k in keys] + [
                rb.column("slot"), _nullable(out_a), _nullable(out_p),
                pa.array(out_n, pa.int64()), rb.column("n_total")]
            names = keys + ["slot", "slot_anchor_us", "prev_anchor_us", "n_before", "n_total"]
            if with_ties:
                arrays.append(_nullable(out_t))
                names.append("trigger_id")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def python_partitions(spark) -> int:
    """Partition count for the Arrow passes. They are CPU-bound per row, so the count
    is pinned to the session's shuffle partitions instead of letting adaptive
    execution coalesce small (in bytes) inputs into a few tasks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def slot_anchors(points: DataFrame, keys: list[str], ts_col: str, width_us: int,
                 tie_col: str | None = None) -> DataFrame:
    """Anchors of the restart-on-first-late-packet window, one row per non-empty slot.

    ``points`` holds ``keys``, ``ts_col`` (and ``tie_col`` when given); duplicates
    are harmless. The result has ``keys``, ``slot`` (``ts div width``),
    ``slot_anchor_us`` (the anchor opened in this slot, or null), ``prev_anchor_us``
    (the last anchor before this slot, or null), ``n_before`` (anchors of the key
    before this slot) and ``n_total`` (anchors of the key). With ``tie_col``, ``trigger_id`` is the smallest ``tie_col``
    among rows at the slot's anchor time (null for the key's first anchor): the row
    that closes the previous window.
    """
    key_cols = [F.col(k) for k in keys]
    pts = points.select(*key_cols, F.col(ts_col).alias("_ts"),
                        *([F.col(tie_col).alias("_tie")] if tie_col else []))
    # Null keys never match the joins below; filtering them here (rather than letting
    # the optimizer infer it on one branch only) keeps the slot table's two uses
    # identical, so its shuffle is computed once and reused.
    not_null = F.col("_ts").isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    pts = pts.where(not_null)
    pts = pts.withColumn("slot", F.floor(F.col("_ts") / F.lit(width_us)).cast("long"))
    pts = pts.withColumn("off", F.col("_ts") - F.col("slot") * F.lit(width_us))
    if tie_col:
        per_time = pts.groupBy(*keys, "slot", "off").agg(F.min("_tie").alias("tie"))
        slots = per_time.groupBy(*keys, "slot").agg(
            F.array_sort(F.collect_list(F.struct("off", "tie"))).alias("pairs"))
        slots = slots.select(*keys, "slot", F.col("pairs.off").alias("offs"),
                             F.col("pairs.tie").alias("ties"))
    else:
        slots = pts.groupBy(*keys, "slot").agg(F.array_sort(F.collect_set("off")).alias("offs"))
    slots = slots.withColumn("blk", F.floor(F.col("slot") / F.lit(BLOCK_SLOTS)).cast("long"))
    # The slot table is read twice, to compose block functions and to evaluate slots. Both
    # uses read the same columns, so that its shuffle runs once and is reused. It isn't
    # persisted: a cached table would outlive the job and hide files added later.
    slots = (slots.where(F.col("slot").isNotNull() & F.col("blk").isNotNull())
             .repartition(*keys, "blk"))

    key_fields = [points.schema[k] for k in keys]
    arr = T.ArrayType(T.LongType())
    block_schema = T.StructType(key_fields + [
        T.StructField("blk", T.LongType()), T.StructField("breaks", arr),
        T.StructField("outs", arr), T.StructField("cnts", arr), T.StructField("lasts", arr)])
    blocks = (slots.select(*keys, "blk", "slot", "offs", *(["ties"] if tie_col else []))
              .sortWithinPartitions(*keys, "blk", "slot")
              .mapInArrow(_block_functions(keys, width_us), block_schema))

    sweep_schema = T.StructType(key_fields + [
        T.StructField("blk", T.LongType()), T.StructField("entry", T.LongType()),
        T.StructField("n_before", T.LongType()), T.StructField("last_before", T.LongType()),
        T.StructField("n_total", T.LongType())])
    entries = (blocks.repartition(*keys).sortWithinPartitions(*keys, "blk")
               .mapInArrow(_sweep(keys), sweep_schema))

    eval_fields = key_fields + [
        T.StructField("slot", T.LongType()), T.StructField("slot_anchor_us", T.LongType()),
        T.StructField("prev_anchor_us", T.LongType()), T.StructField("n_before", T.LongType()),
        T.StructField("n_total", T.LongType())]
    if tie_col:
        eval_fields.append(T.StructField("trigger_id", T.LongType()))
    joined = slots.join(entries, on=keys + ["blk"], how="inner")
    cols = [*keys, "blk", "slot", "offs", "entry", "n_before", "last_before", "n_total"]
    if tie_col:
        cols.append("ties")
    return (joined.select(*cols).sortWithinPartitions(*keys, "blk", "slot")
            .mapInArrow(_evaluate(keys, width_us, bool(tie_col)), T.StructType(eval_fields)))


def assign_anchor(rows: DataFrame, anchors: DataFrame, keys: list[str], ts_col: str,
                  width_us: int) -> DataFrame:
    """Attach ``anchor_us`` and ``window_no`` (0-based anchor ordinal within the key)
    to every row, from the per-slot anchors of :func:`slot_anchors`.

    A row's anchor is its own slot's anchor when the row is at or after it, else the
    last anchor before the slot (which is then in the previous slot).
    """
    slot = F.floor(F.col(ts_col) / F.lit(width_us)).cast("long")
    joined = rows.withColumn("slot", slot).join(
        anchors.select(*keys, "slot", "slot_anchor_us", "prev_anchor_us", "n_before"),
        on=keys + ["slot"], how="inner")
    own = F.col("slot_anchor_us").isNotNull() & (F.col(ts_col) >= F.col("slot_anchor_us"))
    return (joined
            .withColumn("anchor_us", F.when(own, F.col("slot_anchor_us"))
                        .otherwise(F.col("prev_anchor_us")))
            .withColumn("window_no", F.when(own, F.col("n_before"))
                        .otherwise(F.col("n_before") - 1))
            .drop("slot", "slot_anchor_us", "prev_anchor_us", "n_before"))
