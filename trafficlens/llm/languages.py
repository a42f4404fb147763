"""Languages of a text as a mixture inferred from byte trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from trafficlens.llm.frames import append_columns, row_slices, text_buffers
from trafficlens.llm.words import ALPHANUMERIC, LOWER

BUCKETS = 4096
#: Texts used to learn a language, about, and the most trigrams that one of them counts for.
SAMPLE_DOCUMENTS, SAMPLE_TRIGRAMS = 2000, 20_000
STEPS = 12
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Digits say nothing about a language.
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the byte trigrams of each row. Everything but letters counts as a gap,
    and gaps of any length as one."""
    data, offsets = text_buffers(texts)
    data = LOWER[data]
    data = np.where(LETTERS[data], data, 32).astype(np.int64)
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[kept]
    data = data[kept]
    if len(data) < 3:
        return np.zeros((len(texts), BUCKETS), np.float32)
    gram = ((data[:-2] * 257 + data[1:-1]) * 257 + data[2:]) * 0x9E3779B1 >> 11 & (BUCKETS - 1)
    whole = row[:-2] == row[2:]
    return np.bincount(row[:-2][whole] * BUCKETS + gram[whole], minlength=len(texts) * BUCKETS) \
        .reshape(-1, BUCKETS).astype(np.float32)


@dataclass
class LanguageModel:
    """``chances[i]`` holds how likely each trigram bucket is in ``names[i]``, and ``common[i]`` how
    much of the learned texts is in that language."""

    names: list[str]
    chances: np.ndarray
    common: np.ndarray | None = None

    def mixture(self, counts: np.ndarray) -> np.ndarray:
        """Each row's share of every language, zero for languages that are not in it.

        Expectation-maximisation fits the shares to all trigrams. Then the languages join in
        the order of their shares, the shares are fitted anew to each set, and the set whose
        likelihood pays best for its size, by the Bayesian information criterion, is chosen. A
        row's search ends when no larger set can pay, whatever its shares.
        """
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        shares = self._fit(counts, total, np.ones((len(counts), len(self.names)), np.float32))
        order = np.argsort(-shares, axis=1, kind="stable")
        best, cost = np.zeros_like(shares), np.full(len(counts), np.inf)
        price, most = np.log(total[:, 0]), self._most_likely(counts, total, shares)
        rows = np.arange(len(counts))
        for size in range(1, len(self.names) + 1):
            rows = rows[size * price[rows] - 2 * most[rows] < cost[rows]]
            if not len(rows):
                break
            allowed = np.zeros((len(rows), len(self.names)), np.float32)
            np.put_along_axis(allowed, order[rows, :size], 1, axis=1)
            fitted = self._fit(counts[rows], total[rows], allowed)
            now = size * price[rows] - 2 * self._likelihood(counts[rows], fitted)
            better = now < cost[rows]
            best[rows[better]], cost[rows[better]] = fitted[better], now[better]
        return best

    def _likelihood(self, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return (counts * np.log(np.maximum(shares @ self.chances, 1e-30))).sum(1, dtype=np.float64)

    def _most_likely(self, counts: np.ndarray, total: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """A bound that no shares' log-likelihood exceeds: by Jensen's inequality, none gains more
        on ``shares`` than the logarithm of the steepest language's mean ratio, per trigram."""
        ratios = (counts / np.maximum(shares @ self.chances, 1e-30)) @ self.chances.T / total
        return self._likelihood(counts, shares) + total[:, 0] * np.log(np.maximum(ratios.max(1), 1)) + 0.01

    def _fit(self, counts: np.ndarray, total: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        shares = allowed / allowed.sum(1, keepdims=True)
        if allowed[0].sum() == 1:
            return shares
        for _ in range(STEPS):
            shares = shares * ((counts / np.maximum(shares @ self.chances, 1e-30)) @ self.chances.T) / total
            shares /= np.maximum(shares.sum(1, keepdims=True), 1e-30)
        return shares


def fit_languages(docs: DataFrame, learn: Column, most: int = SAMPLE_DOCUMENTS, key: str = "doc_id",
                  text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn each language's trigrams from about ``most`` texts for which ``learn`` holds.

    A hash of the key picks the texts, a rarer language with a higher chance. All trigrams of a
    text count; those of a very long one are scaled down to ``SAMPLE_TRIGRAMS``, so that none
    outweighs the others.
    """
    known = docs.where(learn & F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    chance = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, most / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < chance[F.col(language)]).select(
        F.col(language).alias("lang"), F.col(text).alias("text"))

    def run(batches):
        sums: dict[str, np.ndarray] = {}  # added up in each task, then over all of them in a shuffle
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for start, stop in row_slices(batch.column(1)):
                for at in range(start, stop, 200):
                    part = names[at:min(at + 200, stop)]
                    counts = trigram_counts(batch.column(1).slice(at, len(part)))
                    counts *= np.minimum(SAMPLE_TRIGRAMS / np.maximum(counts.sum(1, keepdims=True), 1), 1)
                    for name in set(part):
                        sums[name] = sums.get(name, 0) + counts[part == name].sum(0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * BUCKETS), pa.array(np.arange(BUCKETS, dtype=np.int32)),
                 pa.array(total.astype(np.float64))], names=["lang", "bucket", "n"])

    names = sorted(sizes)
    chances = np.full((len(names), BUCKETS), 0.5)
    for r in sample.mapInArrow(run, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(
            F.sum("n").alias("n")).collect():
        chances[names.index(r.lang), r.bucket] += r.n
    common = np.array([sizes[name] for name in names]) / sum(sizes.values())
    return LanguageModel(names, (chances / chances.sum(1, keepdims=True)).astype(np.float32), common.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred``, the language with the largest share of the whole text, ``score``,
    that share, and ``languages``, the shares of all languages found in it.

    A null text, a text without letters, and any text if no language was learned, are ``und``
    with score 0 and no languages. A text too short to tell, of one or two letters, gets the shares
    that the languages have in the learned texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.names, model.chances, model.common))

    def make():
        fitted = LanguageModel(*shared.value)

        def compute(texts: pa.Array) -> list:
            names, scores, found = [], [], []
            for at in range(0, len(texts), 200):
                part = texts.slice(at, 200)
                shares = [None] * len(part)
                if fitted.names:
                    counts = trigram_counts(part)
                    shares = fitted.mixture(counts)
                    if fitted.common is not None:
                        shares[counts.sum(1) == 0] = fitted.common
                for value, share in zip(part, shares):
                    if share is None or not LETTER.search(value.as_py() or ""):
                        names.append(UNKNOWN), scores.append(0.0), found.append({})
                        continue
                    top = int(np.argmax(share))
                    names.append(fitted.names[top])
                    scores.append(float(min(share[top], 1)))
                    found.append({fitted.names[i]: float(share[i]) for i in np.flatnonzero(share)})
            return [names, scores, [list(f.items()) for f in found]]

        return compute

    return append_columns(docs, "lang_pred string, score double, languages map<string,double>", make, text)
