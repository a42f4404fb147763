"""Group spelling variants: words that differ by one character, the rare ones led to the common.

Every word's neighbourhood, all texts one edit away, is generated and probed against Bloom filters
of the vocabulary, one for each word length, that every worker holds. Only the few edits that the
filters let pass are shuffled to the vocabulary, where a join removes those that are no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import ceil, log, log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from trafficlens.llm.frames import keep_table
from trafficlens.llm.words import BASE, INVERSE, scramble

#: Words are runs of these letters; only A-Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
NO_LETTER = re.compile("[^a-zÀ-ÿ]")
#: Letters that an edit may insert, as code points.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: Text searched at once, and different words counted in a task before their counts are passed on.
SEARCHED_CHARS, COUNTED_WORDS = 1 << 20, 1 << 18
#: Bits of a filter for each word, and the most 64-bit lanes of all filters together (32 MB). A
#: larger vocabulary lets more false edits pass to the join, which removes them.
BITS, MOST_LANES = 16, 1 << 22
#: Lanes in a block; a word sets one bit in each lane of its block.
BLOCK = 4
#: Words whose neighbourhoods are generated together, and replacements probed at once.
AT_ONCE, PROBED = 256, 1 << 18


def as_spelled(doc_id: object, word: str) -> str:
    """The word itself: the spelling that a document uses counts."""
    return word


def count_words(docs: DataFrame, respell: Callable[[object, str], str] = as_spelled, least_length: int = 6,
                least_count: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all documents, of the words that are long and
    frequent enough. ``respell`` may change a document's spelling of a word before it counts. A
    null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1)):
                for word, n in words_in(value.as_py() or "").items():
                    counts[respell(doc.as_py(), word)] += n
                if len(counts) > COUNTED_WORDS:
                    yield listed(counts)
                    counts.clear()
        yield listed(counts)

    def listed(counts: Counter[str]) -> pa.RecordBatch:
        long = {w: n for w, n in counts.items() if len(w) >= least_length}
        columns = [pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return (docs.select(key, text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def words_in(text: str) -> Counter[str]:
    """The words of a text with their occurrences."""
    text = text.encode().lower().decode()  # bytes.lower changes A-Z only
    found: Counter[str] = Counter()
    at = 0
    while at < len(text):
        gap = NO_LETTER.search(text, at + SEARCHED_CHARS)
        stop = gap.start() if gap else len(text)
        found.update(WORD.findall(text, at, stop))
        at = stop
    return found


def letter_values(codes: np.ndarray) -> np.ndarray:
    return scramble(codes.astype(np.uint64) + np.uint64(1))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n - 1``, modulo 2 to the 64."""
    return np.cumprod(np.array([1, *[base] * (n - 1)], np.uint64))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the rows of words that long and their code points as a matrix."""
    lengths = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        joined = "".join(words.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(rows), length)


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of code points: a polynomial, so that an edit's hash follows from
    sums over what lies before and after it."""
    return (letter_values(codes) * powers(BASE, codes.shape[1])).sum(axis=1, dtype=np.uint64)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bit it sets in each of the block's lanes."""
    mixed = scramble(hashes)
    bits = (mixed[..., None] >> np.arange(0, 6 * BLOCK, 6, dtype=np.uint64)) & np.uint64(63)
    return (mixed >> np.uint64(6 * BLOCK)) % np.uint64(blocks), np.uint64(1) << bits


def plan_filters(lengths: dict[int, int]) -> dict[int, int]:
    """Blocks of the filter for each word length, given the number of words that long."""
    wanted = {length: ceil(n * BITS / 64 / BLOCK) for length, n in lengths.items()}
    shrink = min(1.0, MOST_LANES / BLOCK / max(sum(wanted.values()), 1))
    return {length: max(1, int(blocks * shrink)) for length, blocks in wanted.items()}


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length. Lanes are put together in a shuffle; the
    driver gets the finished filters, whose size is bounded."""
    blocks = plan_filters(dict(words.groupBy(F.char_length("word")).count().collect()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in by_length(batch.column(0)):
                length = codes.shape[1]
                block, bits = places(word_hashes(codes), blocks[length])
                lane = block[:, None].astype(np.int64) * BLOCK + np.arange(BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(lane.size, length, np.int32)), pa.array(lane.ravel()),
                     pa.array(bits.ravel().view(np.int64))], ["length", "lane", "bits"])

    filters = {length: np.zeros(n * BLOCK, np.uint64) for length, n in blocks.items()}
    lanes = words.select("word").mapInArrow(run, "length int, lane long, bits long").groupBy("length", "lane").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    length, lane, bits = (lanes.column(i).to_numpy() for i in range(3))
    for n, lane_bits in filters.items():
        lane_bits[lane[length == n]] = bits[length == n].view(np.uint64)
    return {n: lane_bits.reshape(-1, BLOCK) for n, lane_bits in filters.items()}


def may_hold(filters: dict[int, np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be those of a word of this length."""
    if length not in filters:
        return np.zeros(hashes.shape, bool)
    block, bits = places(hashes, len(filters[length]))
    return ((filters[length][block] & bits) == bits).all(axis=-1)


def likely_edits(codes: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Edits of words of one length that may be words: the rows and the edited texts.

    A deletion from one word is an insertion into the other, and of two words that differ in a
    letter one has the larger letter. So deletions and replacements by larger letters find every
    pair of neighbours once.
    """
    count, length = codes.shape
    power, values = powers(BASE, length), letter_values(codes)
    terms = values * power
    whole = terms.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    without = before + (whole[:, None] - before - terms) * np.uint64(INVERSE)
    again = np.zeros(codes.shape, bool)  # of equal letters in a row, only the first is deleted
    again[:, 1:] = codes[:, 1:] == codes[:, :-1]
    row, at = np.nonzero(may_hold(filters, length - 1, without) & ~again)
    if len(row):
        yield row, [text[:i] + text[i + 1:] for text, i in zip(texts_of(codes[row]), at)]
    step = max(1, PROBED // count // len(LETTERS))
    for start in range(0, length, step):
        span = slice(start, start + step)
        row, at, letter = np.nonzero(LETTERS > codes[:, span, None])
        at += start
        passed = may_hold(filters, length, whole[row] - terms[row, at] + letter_values(LETTERS)[letter] * power[at])
        row, at, letter = row[passed], at[passed], letter[passed]
        if len(row):
            changed = codes[row]
            changed[np.arange(len(row)), at] = LETTERS[letter]
            yield row, texts_of(changed)


def texts_of(codes: np.ndarray) -> list[str]:
    text = codes.astype("<u4").tobytes().decode("utf-32-le")
    return [text[i:i + codes.shape[1]] for i in range(0, len(text), codes.shape[1])]


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced character, once:
    ``word``, ``n``, ``other`` and ``other_n``."""
    shared = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, codes in by_length(batch.column(0)):
                for at in range(0, len(rows), AT_ONCE):
                    for row, edits in likely_edits(codes[at:at + AT_ONCE], shared.value):
                        taken = batch.take(pa.array(rows[at:at + AT_ONCE][row]))
                        edited = pa.array(edits, pa.string())
                        yield pa.RecordBatch.from_arrays([*taken.columns, edited], ["word", "n", "other"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, other string").join(
        words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """For each of ``words`` (``word``, unique and of the letters a-z and À-ÿ, and ``n``): ``form``, ``root``, ``n``, ``n_near``
    and ``form_n``.

    The form is the most frequent neighbour (of equal ones the first by code points) if it is at
    least ``times`` as frequent as the word, else null. The root is where the forms lead.
    """
    words = keep_table(words.select("word", "n"), "vocabulary")
    one, two = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    sides = F.array(F.struct(one.alias("of"), two.alias("near")), F.struct(two.alias("of"), one.alias("near")))
    near = neighbours(words).select(F.inline(sides)).groupBy(F.col("of.word").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near.n")).alias("minus_n"), F.col("near.word").alias("word"))).alias("most"))
    form = F.struct(F.col("most.word").alias("word"), (-F.col("most.minus_n")).alias("n"))
    found = keep_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("most.minus_n") >= F.col("n") * times, form).alias("form")), "spellings")
    steps = found.where(F.col("form").isNotNull()).select("word", F.col("form.word").alias("root"))
    # Each form is at least ``times`` as frequent as the last, which bounds how many follow.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    longest = int(log(most / least) / log(times)) + 1 if most else 1
    for _ in range(ceil(log2(longest))):  # every join doubles the way that is behind a word
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = keep_table(steps.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(steps, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))


def with_slips(share: int) -> Callable[[object, str], str]:
    """Spell one in ``share`` of the words of a document without one of their letters, always the
    same ones: a known rate of typing errors."""
    def respell(doc_id: object, word: str) -> str:
        h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        if h % share:
            return word
        return word[:h % len(word)] + word[h % len(word) + 1:]

    return respell
