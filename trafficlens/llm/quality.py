"""Text quality by attention over the passages of a document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trafficlens.llm.frames import append_columns, row_slices, text_buffers
from trafficlens.llm.samples import labelled_sample

#: Bytes of a passage; the last one of a text may be up to half as long again.
PASSAGE_BYTES = 400
#: Buckets for pairs of neighbouring bytes of a passage.
PAIR_BUCKETS = 256
#: Labelled documents used for fitting, with all their passages.
SAMPLE_DOCUMENTS = 6000
ACCEPT = 0.7

#: Byte classes: letters in upper and lower case, digits, white space, common and other
#: punctuation, and bytes of non-ASCII characters.
KIND = np.full(256, 5)
KIND[65:91], KIND[97:123], KIND[48:58], KIND[128:] = 0, 1, 2, 6
KIND[[32, *range(9, 14)]] = 3
KIND[[ord(c) for c in ".,;:'\"-()?"]] = 4
KINDS = 7


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the number of passages of each text.

    Features: shares of byte classes and of hashed byte pairs (upper and lower case apart),
    repetition at short distances, and the passage's length. An empty text is one empty passage.
    """
    data, offsets = text_buffers(texts)
    size = np.diff(offsets)
    count = np.maximum((size + PASSAGE_BYTES // 2) // PASSAGE_BYTES, 1)
    before = np.cumsum(count) - count
    row = np.repeat(np.arange(len(count)), count)
    begin = offsets[row] + (np.arange(len(row)) - before[row]) * PASSAGE_BYTES
    end = np.append(begin[1:], len(data))
    length = end - begin
    passage = np.repeat(np.arange(len(row)), length)
    total = np.maximum(length, 1)[:, None]

    def share(group: np.ndarray, groups: int) -> np.ndarray:
        return np.bincount(passage[:len(group)] * groups + group, minlength=len(row) * groups) \
            .reshape(-1, groups) / total

    pairs = data.astype(np.int64)
    if len(data):
        pairs = (pairs[:-1] * 263 + pairs[1:]) * 40503 >> 7 & (PAIR_BUCKETS - 1)
    # A word that comes back at once repeats four bytes at a distance of its length.
    four = np.zeros(max(len(data) - 3, 0), np.uint32)
    for i in range(4):
        four = four * np.uint32(257) + data[i:len(data) - 3 + i]
    again = np.zeros(len(data), bool)
    for distance in range(2, 24):
        if len(four) > distance:
            again[distance:len(four)] |= four[distance:] == four[:-distance]
    features = [share(KIND[data], KINDS), 4 * np.sqrt(share(pairs, PAIR_BUCKETS)), share(again.astype(np.int64), 2)[:, 1:],
                np.log1p(length)[:, None] / 6]
    return np.concatenate(features, axis=1).astype(np.float32), count


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passages: each passage is encoded as h = tanh(x E), weighted with the
    softmax of (tanh(h V) * sigmoid(h U)) w, and the weighted sum of all h is scored."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, x: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        p, begin = self.weights, np.cumsum(count) - count
        row = np.repeat(np.arange(len(count)), count)
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        raw = (t * g) @ p["w"]
        raw = np.exp(raw - np.maximum.reduceat(raw, begin)[row])
        a = raw / np.add.reduceat(raw, begin)[row]
        z = np.add.reduceat(a[:, None] * h, begin)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "row": row, "begin": begin,
                "score": sigmoid(z @ p["o"] + p["b"])}

    def gradient(self, f: dict[str, np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
        p, row = self.weights, f["row"]
        d = (f["score"] - label) / len(label)
        dz = (d[:, None] * p["o"])[row]
        da = (dz * f["h"]).sum(1)
        draw = f["a"] * (da - np.add.reduceat(f["a"] * da, f["begin"])[row])
        dgate = draw[:, None] * p["w"]
        dt, dg = dgate * f["g"] * (1 - f["t"] ** 2), dgate * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T
        dh *= 1 - f["h"] ** 2
        return {"E": f["x"].T @ dh, "e": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
                "w": (f["t"] * f["g"]).T @ draw, "o": f["z"].T @ d, "b": d.sum(keepdims=True)}


def fit_attention(x: np.ndarray, count: np.ndarray, label: np.ndarray, width: int = 24, steps: int = 1500,
                  batch: int = 128, decay: float = 1e-3, seed: int = 7) -> AttentionModel:
    """Fit the model with Adam on documents given as passages ``x`` and their ``count``."""
    random, size = np.random.default_rng(seed), x.shape[1]
    shapes = {"E": (size, width), "e": (width,), "V": (width, 12), "U": (width, 12), "w": (12,), "o": (width,), "b": (1,)}
    weights = {k: (random.standard_normal(s) / np.sqrt(s[0]) if len(s) > 1 or k in "wo" else np.zeros(s)).astype(np.float32)
               for k, s in shapes.items()}
    model = AttentionModel(weights, x.mean(0), x.std(0) + 0.02)
    first, moments = np.cumsum(count) - count, {k: [0.0, 0.0] for k in weights}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(count), min(batch, len(count)))
        n = count[chosen]
        rows = np.repeat(first[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        for k, g in model.gradient(model.forward(x[rows], n), label[chosen]).items():
            g = g + decay * weights[k] * (k != "b")
            m = moments[k]
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
            rate = 0.004 * min(1.0, 2 * (1 - step / steps))
            weights[k] -= (rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, most: int = SAMPLE_DOCUMENTS,
                label: str = "quality") -> AttentionModel | None:
    """Fit the classifier on all passages of at most ``most`` labelled documents. None if there are
    no labels to learn from."""
    sample = labelled_sample(docs, labels, label, learn, most)

    def run(batches):
        for batch in batches:
            for start, stop in row_slices(batch.column(0)):
                part = batch.slice(start, stop - start)
                x, count = encode_passages(part.column(0))
                passages = [p.astype(np.float16).tobytes() for p in np.split(x, np.cumsum(count)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(passages, pa.binary()), part.column(1)], names=["x", "label"])

    rows = sorted(sample.mapInArrow(run, "x binary, label int").collect())
    if not rows:
        return None
    parts = [np.frombuffer(r.x, np.float16).reshape(-1, KINDS + PAIR_BUCKETS + 2) for r in rows]
    return fit_attention(np.concatenate(parts).astype(np.float32), np.array([len(p) for p in parts]),
                         np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None, column: str = "score", text: str = "text") -> DataFrame:
    """Append the probability that a text is of good quality, judged by all its passages.

    A null text counts as empty; an empty text is scored like any other. Without a model every
    score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model and (model.weights, model.mean, model.scale))

    def make():
        fitted = shared.value and AttentionModel(*shared.value)

        def compute(texts: pa.Array) -> list:
            if fitted is None:
                return [np.full(len(texts), 0.5)]
            return [fitted.forward(*encode_passages(texts))["score"].astype(np.float64)]

        return compute

    return append_columns(docs, f"`{column}` double", make, text)


def predicted(score: str = "score") -> Column:
    return (F.col(score) >= ACCEPT).cast("int")
