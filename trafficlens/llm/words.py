"""Words of whole text columns as numpy arrays: positions, 64-bit hashes and runs of words.

Everything works on the UTF-8 bytes of a column at once, so a task handles millions of words
without a Python object for each. Bytes of 0x80 and above belong to non-ASCII characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trafficlens.llm.frames import text_buffers

#: A-Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes of words that only ASCII white space ends.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """``data`` holds the lower-cased bytes of all rows; word i is ``data[starts[i]:ends[i]]``;
    row r has words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: pa.Array, letters: np.ndarray = ALPHANUMERIC) -> Words:
    """Words of every row: the longest runs of the bytes marked in ``letters``."""
    data, offsets = text_buffers(texts)
    data = LOWER[data]
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               block: int = 1 << 20) -> np.ndarray:
    """64-bit polynomial hash of each span; the spans must be in order of their starts.

    Sums over prefixes give every span in constant time. They cover about ``block`` bytes at
    a time, which bounds the memory.
    """
    out = np.empty(len(starts), np.uint64)
    longest = int((ends - starts).max(initial=0))
    power = np.full(block + longest + 1, BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    inverse = np.full(len(power), INVERSE, np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(starts, low + block)), at + 1)
        high = int(ends[at:to].max())
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=total[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (total[b] - total[a]) * inverse[a]
        at = to
    return scramble(out)


def runs_of_words(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` consecutive words of a row; a row of fewer words, but not none,
    is one run. Returns the first and last word of each run and the runs before each row."""
    n = words.counts
    runs = np.where(n == 0, 0, np.maximum(n - length + 1, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(n)), runs)
    head = words.first[row] + np.arange(before[-1]) - before[row]
    return head, np.minimum(head + length, words.first[row + 1]) - 1, before
