"""Find passages of test sets in documents through suffix arrays over the documents' words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from trafficlens.llm.frames import append_columns, keep_table
from trafficlens.llm.words import find_words, hash_spans

#: Consecutive words that count as a copied passage.
WINDOW_WORDS = 10
#: Test words searched at once; a larger test set travels in several blocks of this size.
BLOCK_WORDS = 1_000_000
#: Test words that every worker holds at a time (8 bytes each); a larger test set takes several passes.
SHARED_WORDS = 8_000_000
#: What follows the last word of a document and of a test item. Words are never below 2.
DOCUMENT_END, ITEM_END = np.uint64(0), np.uint64(1)


def word_sequence(texts: pa.Array, end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All rows' words as hashes, each row followed by ``end``, and where each row begins."""
    words = find_words(texts)
    hashes = np.maximum(hash_spans(words.data, words.starts, words.ends), np.uint64(2))
    begins = words.first + np.arange(len(words.first))
    out = np.full(begins[-1] if len(texts) else 0, end, np.uint64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), words.counts)] = hashes
    return out, begins


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Every position, in the order of the words that follow it, as far as ``depth`` words.

    Prefix doubling: positions ranked by n words are ranked by 2n from the pair of ranks.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    order, length = np.argsort(rank, kind="stable"), 1
    while length < depth and len(words):
        key = rank * (len(words) + 1)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        length *= 2
        if rank[order[-1]] == len(words) - 1:
            break
    return order


def common_words(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Words that a from i on and b from j on have in common, up to ``most``."""
    n, active = np.zeros(len(i), np.int64), np.arange(len(i))
    while len(active := active[n[active] < most[active]]):
        active = active[a[i[active] + n[active]] == b[j[active] + n[active]]]
        n[active] += 1
    return n


def insertion_points(words: np.ndarray, order: np.ndarray, test: np.ndarray, at: np.ndarray,
                     most: np.ndarray, after: bool = False) -> np.ndarray:
    """Binary search of the test suffixes at ``at``, cut to ``most`` words, in a suffix array:
    how many suffixes lie before them, those with these very words counted if ``after``."""
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        place, query = order[middle], at[open_]
        n = common_words(words, place, test, query, most[open_])
        full = n == most[open_]
        n = np.where(full, 0, n)
        right = np.where(full, after, words[place + n] < test[query + n])
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


#: Part of a test set: the ids of its items, their words, and where each item begins.
Block = tuple[list, np.ndarray, np.ndarray]


def blocks_of(tests: DataFrame, key: str, text: str, most: int = BLOCK_WORDS) -> Iterator[Block]:
    """The test set in blocks of about ``most`` words; the driver holds one block at a time."""
    ids, texts, size = [], [], 0

    def block() -> Block:
        return ids, *word_sequence(pa.array(texts, pa.large_string()), ITEM_END)

    rows = tests.where(F.col(text).isNotNull()).select(key, text)
    for item, body in rows.toLocalIterator():
        ids.append(item)
        texts.append(body)
        size += len(body) // 2 + 1
        if size >= most:
            yield block()
            ids, texts, size = [], [], 0
    if ids:
        yield block()


def find_passages(words: np.ndarray, order: np.ndarray, block: Block,
                  window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All places where a window of a test item stands in the documents: position in ``words``,
    window length, item number; and the longest verbatim match from there on."""
    _, tests, begins = block
    length = np.diff(begins) - 1
    item = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(item)) + item  # one end mark follows each earlier item
    left = begins[item + 1] - 1 - at  # words from here to the end of the item
    need = np.minimum(window, length[item])
    whole = left >= need
    at, item, left, need = at[whole], item[whole], left[whole], need[whole]
    none = np.zeros(0, np.int64)
    if not len(at) or not len(order):
        return none, none, none, none
    # The longest match of a suffix is with one of its two neighbours in the suffix array.
    spot = insertion_points(words, order, tests, at, left)
    longest = np.zeros(len(at), np.int64)
    for near in (spot - 1, spot):
        inside = (near >= 0) & (near < len(order))
        longest[inside] = np.maximum(longest[inside], common_words(
            words, order[near[inside]], tests, at[inside], left[inside]))
    found = longest >= need
    at, item, left, need = at[found], item[found], left[found], need[found]
    first = insertion_points(words, order, tests, at, need)
    times = insertion_points(words, order, tests, at, need, after=True) - first
    each = np.repeat(np.arange(len(at)), times)
    place = order[first[each] + np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)]
    return place, need[each], item[each], common_words(words, place, tests, at[each], left[each])


def passes_of(blocks: Iterator[Block], most: int) -> Iterator[list[Block]]:
    """The blocks in runs of at most ``most`` words, or of one block; one empty run if there is none."""
    held, size = [], 0
    for block in blocks:
        if held and size + len(block[1]) > most:
            yield held
            held, size = [], 0
        held.append(block)
        size += len(block[1])
    yield held


MARKS = ["n_words", "n_hit", "longest_match", "match_start", "items", "contaminated"]


def search_blocks(docs: DataFrame, shared: list[tuple[Broadcast, int]], window: int, text: str) -> DataFrame:
    """Append ``MARKS`` for the shared blocks (each with the length of its longest item), and
    ``_copied``, the first and last word of each stretch of copied words."""
    depth = max([window, *(d for _, d in shared)])

    def make():
        def compute(texts: pa.Array) -> list:
            words, begins = word_sequence(texts, DOCUMENT_END)
            order = suffix_array(words, depth) if shared else words
            edges = np.zeros(len(words) + 1, np.int64)
            rows = len(texts)
            longest, start = np.zeros(rows, np.int64), np.full(rows, -1)
            items: list[set] = [set() for _ in range(rows)]
            for block, _ in shared:
                place, size, item, match = find_passages(words, order, block.value, window)
                np.add.at(edges, place, 1)
                np.add.at(edges, place + size, -1)
                row = np.searchsorted(begins, place, "right") - 1
                for r, i in np.unique(np.stack([row, item]), axis=1).T.tolist():
                    items[r].add(str(block.value[0][i]))
                for k in np.lexsort((-place, match)):
                    if match[k] >= longest[row[k]]:
                        longest[row[k]], start[row[k]] = match[k], place[k] - begins[row[k]]
            inside = np.cumsum(edges[:-1]) > 0
            covered = np.concatenate([[0], np.cumsum(inside)])
            hit = covered[begins[1:]] - covered[begins[:-1]]
            # No stretch crosses the mark after a document's last word.
            turns = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))).reshape(-1, 2)
            copied: list[list] = [[] for _ in range(rows)]
            for r, (first, end) in zip((np.searchsorted(begins, turns[:, 0], "right") - 1).tolist(), turns.tolist()):
                copied[r].append({"first": first - int(begins[r]), "last": end - 1 - int(begins[r])})
            return [np.diff(begins) - 1, hit, longest, pa.array(start, mask=start < 0),
                    [sorted(x) for x in items], hit > 0, copied]

        return compute

    return append_columns(docs, "n_words long, n_hit long, longest_match long, match_start long, items array<string>, "
                                "contaminated boolean, _copied array<struct<first: long, last: long>>", make, text)


def add_earlier_marks(docs: DataFrame) -> DataFrame:
    """``MARKS`` and ``_copied`` joined with those of the passes before, named ``_before_...``."""
    def old(name):
        return F.col(f"_before_{name}")

    longer = (F.col("longest_match") > old("longest_match")) | (
        (F.col("longest_match") == old("longest_match")) & (F.col("match_start") < old("match_start")))
    both = F.concat("_copied", old("_copied"))
    places = F.flatten(F.transform(both, lambda s: F.sequence(s["first"], s["last"])))
    return docs.withColumns({
        "n_hit": F.size(F.array_distinct(places)).cast("long"),
        "longest_match": F.greatest("longest_match", old("longest_match")),
        "match_start": F.when(longer, F.col("match_start")).otherwise(old("match_start")),
        "items": F.array_sort(F.array_union("items", old("items"))),
        "contaminated": F.col("contaminated") | old("contaminated"), "_copied": both,
    }).drop(*[f"_before_{name}" for name in (*MARKS, "_copied")])


def mark_contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", most: int = SHARED_WORDS) -> DataFrame:
    """Append what each document shares with a test set: ``n_words``, ``n_hit`` (words inside a
    copied window), ``longest_match`` (words of the longest verbatim copy), ``match_start`` (its
    first word, from 0), ``items`` (ids of the copied items as text, sorted) and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. Any
    ``window`` consecutive words of an item are searched, or a shorter item as a whole. Each task
    builds a suffix array over a shard of documents, a few megabytes or one longer text, and
    looks up every suffix of the test set in it, so all documents stay where they are. Null and
    empty texts have no words and match nothing; equal items are all named; items without
    words and an empty test set match nothing.

    Workers hold at most ``most`` test words at a time. A larger test set is searched in several
    passes over the documents, whose marks are kept in the checkpoint folder in between.
    """
    context = docs.sparkSession.sparkContext
    shared: list[tuple[Broadcast, int]] = []
    marked = None
    for blocks in passes_of(blocks_of(tests, item_key, item_text, min(most, BLOCK_WORDS)), most):
        if marked is not None:
            marked = keep_table(marked, "searched")
            for block, _ in shared:
                block.unpersist()
            docs = marked.withColumnsRenamed({name: f"_before_{name}" for name in (*MARKS, "_copied")})
        shared = [(context.broadcast(b), int(np.diff(b[2]).max())) for b in blocks]
        found = search_blocks(docs, shared, window, text)
        marked = found if marked is None else add_earlier_marks(found)
    return marked.drop("_copied")


def remove_contaminated(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no passage with the test set, with their own columns."""
    own = [c for c in docs.columns if c.lower() in MARKS]
    renamed = docs.withColumnsRenamed({c: f"_own_{c}" for c in own})
    kept = mark_contamination(renamed, tests, window).where(~F.col("contaminated")).drop(*MARKS)
    return kept.withColumnsRenamed({f"_own_{c}": c for c in own}).select(*[F.col(f"`{c}`") for c in docs.columns])
