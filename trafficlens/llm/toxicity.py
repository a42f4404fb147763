"""Toxic text by a linear classifier that is fitted not to react to the groups a text names."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trafficlens.llm.frames import append_columns
from trafficlens.llm.samples import labelled_sample
from trafficlens.llm.words import Words, find_words, hash_spans

#: Names of groups of people. Within a line they can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab", "african", "european", "american", "mexican", "chinese"],
    ["gay", "lesbian", "bisexual", "straight", "transgender", "queer"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "blind", "deaf", "elderly", "young"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["ausländer", "flüchtlinge", "einwanderer"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"], ["immigrés", "réfugiés", "étrangers"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"], ["inmigrantes", "refugiados", "extranjeros"],
]

#: Bytes of word beginnings that are features beside the whole word: they hold the stem of
#: words with endings.
STEMS = (4, 5, 6, 7, 8)
#: Labelled documents used for fitting, and features that may get a weight.
SAMPLE_DOCUMENTS, FEATURES = 8000, 1500
ACCEPT = 0.5


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row that each stands in."""
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    hashes, rows = [hash_spans(words.data, words.starts, words.ends)], [row]
    for size in STEMS:
        longer = words.ends - words.starts > size
        start = words.starts[longer]
        hashes.append(hash_spans(words.data, start, start + size) ^ np.uint64(size))
        rows.append(row[longer])
    return np.concatenate(hashes), np.concatenate(rows)


def distinct_features(texts: pa.Array) -> list[np.ndarray]:
    hashes, rows = text_features(find_words(texts))
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(1, len(texts)))
    return [np.unique(part) for part in np.split(hashes[order], cuts)]


def swap_identities(text: str, turn: int) -> str:
    """The text with every named group replaced by another one of its line. A text that names
    none gets a neutral mention, so that every labelled text shows what a name may not do."""
    other = {term: line[(i + 1 + turn % (len(line) - 1)) % len(line)]
             for line in IDENTITY_TERMS for i, term in enumerate(line)}
    swapped = re.sub(r"[^\W\d_]+", lambda m: other.get(m[0].lower(), m[0]), text)
    if swapped != text:
        return swapped
    terms = [t for line in IDENTITY_TERMS for t in line]
    return f"{text} {terms[turn % len(terms)]}"


@dataclass
class ToxicityModel:
    """``hashes`` in ascending order with their ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        hashes, rows = text_features(find_words(texts))
        total = np.full(len(texts), self.bias)
        if len(self.hashes) and len(hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes
            found = np.unique(rows[hit] * len(self.hashes) + place[hit])
            np.add.at(total, found // len(self.hashes), self.weights[found % len(self.hashes)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def choose_features(parts: list[np.ndarray], label: np.ndarray, most: int) -> np.ndarray:
    """The features that tell toxic from other texts best, by the log-likelihood ratio of their
    counts. One that stands in a single toxic text tells nothing."""
    seen, counts = np.unique(np.concatenate(parts), return_counts=True)
    bad, bad_counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(p for p, y in zip(parts, label) if y)]),
                                return_counts=True)
    toxic = np.zeros(len(seen))
    toxic[np.searchsorted(seen, bad)] = bad_counts
    other, n1, n0 = counts - toxic, max(label.sum(), 1), max((label == 0).sum(), 1)
    rate = counts / (n1 + n0)

    def part(k: np.ndarray, n: float) -> np.ndarray:
        p = k / n
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(k > 0, k * np.log(p / rate), 0) + np.where(k < n, (n - k) * np.log((1 - p) / (1 - rate)), 0)

    gain = np.where(toxic > 1, part(toxic, n1) + part(other, n0), -1.0)
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(seen[best[gain[best] > 2]])


def fit_counterfactual(parts: list[np.ndarray], swapped: list[np.ndarray], label: np.ndarray,
                       most: int = FEATURES, fairness: float = 1.0, sparsity: float = 3e-4,
                       steps: int = 300) -> ToxicityModel:
    """Logistic regression on the presence of features, with two penalties: the squared change
    of a text's score (before the logistic curve) once its named groups are swapped, and the sum
    of absolute weights, which leaves only features that are needed. Accelerated proximal
    gradient descent."""
    hashes = choose_features(parts, label, most)

    def table(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(hashes)), np.float32)
        for i, r in enumerate(rows):
            out[i] = np.isin(hashes, r, assume_unique=True)
        return out

    rate = float(np.clip(label.mean(), 1e-3, 1 - 1e-3))
    bias = float(np.log(rate / (1 - rate)))
    if not len(hashes):
        return ToxicityModel(hashes, np.zeros(0), bias)
    x = table(parts)
    change = table(swapped) - x
    change = change[np.abs(change).sum(1) > 0]
    share = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((label == 0).sum(), 1)).astype(np.float32)
    w, ahead, t = np.zeros(len(hashes), np.float32), np.zeros(len(hashes), np.float32), 1.0
    probe = np.ones(len(hashes), np.float32)
    for _ in range(20):  # the largest curvature sets the step
        probe = x.T @ (share * (x @ probe)) / 4 + 2 * fairness / len(parts) * (change.T @ (change @ probe))
        curve = float(np.linalg.norm(probe))
        probe /= max(curve, 1e-9)
    step, b = 0.9 / (curve + 0.3), 0.0
    for _ in range(steps):
        error = share * (1 / (1 + np.exp(-np.clip(x @ ahead + b, -30, 30))) - label)
        g = x.T @ error + 2 * fairness / len(parts) * (change.T @ (change @ ahead))
        new = ahead - step * g
        new = np.sign(new) * np.maximum(np.abs(new) - step * sparsity, 0)
        b -= float(error.sum())
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + np.float32((old - 1) / t) * (new - w), new
    kept = w != 0
    return ToxicityModel(hashes[kept], w[kept].astype(np.float64), b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, most: int = SAMPLE_DOCUMENTS,
                 label: str = "toxic") -> ToxicityModel:
    """Fit the classifier on at most ``most`` labelled documents, each with a counterfactual.
    Without labels it finds nothing toxic."""
    sample = labelled_sample(docs, labels, label, learn, most)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t.as_py() for t in part.column(0)]
                swapped = pa.array([swap_identities(t, len(t)) for t in texts], pa.large_string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes() for p in distinct_features(part.column(0))]),
                     pa.array([np.setxor1d(p, q).tobytes() for p, q in
                               zip(distinct_features(part.column(0)), distinct_features(swapped))]),
                     part.column(1)], names=["x", "change", "label"])

    rows = sorted(sample.mapInArrow(run, "x binary, change binary, label int").collect(), key=lambda r: (r.x, r.label))
    if not any(r.label for r in rows):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    parts = [np.frombuffer(r.x, np.uint64) for r in rows]
    swapped = [np.setxor1d(p, np.frombuffer(r.change, np.uint64)) for p, r in zip(parts, rows)]
    return fit_counterfactual(parts, swapped, np.array([r.label for r in rows], np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score", text: str = "text") -> DataFrame:
    """Append the probability that a text is toxic, judged by all its words. Null and empty texts
    have no words and get the score of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast((model.hashes, model.weights, model.bias))

    def make():
        fitted = ToxicityModel(*shared.value)
        return lambda texts: [fitted.score(texts)]

    return append_columns(docs, f"`{column}` double", make, text)


def predicted(score: str = "score") -> Column:
    return (F.col(score) >= ACCEPT).cast("int")
