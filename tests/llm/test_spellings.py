"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest
from llm.corpus_rows import documents

from trafficlens.llm import spellings


def near(a: str, b: str) -> bool:
    """Whether two different words are one insertion, deletion or replacement apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def groups(count: dict[str, int]) -> set[tuple]:
    close = {w: [x for x in count if near(w, x)] for w in count}
    form = {w: min(x, key=lambda o: (-count[o], o)) for w, x in close.items() if x}
    form = {w: f for w, f in form.items() if count[f] >= 5 * count[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(close[w]), count.get(form.get(w))) for w, n in count.items()}


def made_up_words(rng: random.Random) -> dict[str, int]:
    """Words of few letters, so that many are near each other, with chains of ever rarer ones."""
    words = {"".join(rng.choice("abéÿz") for _ in range(rng.randrange(6, 9))): rng.choice([5, 6, 30, 31, 200, 5000])
             for _ in range(500)}
    return words | {"balloon": 9000, "baloon": 900, "baloen": 90, "bxloen": 9, "aaaaaaa": 9, "aaaaaaaa": 50,
                    "q" * 3000: 7, "q" * 3001: 70}


@pytest.mark.parametrize("lanes", [1 << 22, 64])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, lanes):
    """With crowded filters, too, which let most edits pass."""
    monkeypatch.setattr(spellings, "MOST_LANES", lanes)
    monkeypatch.setattr(spellings, "PROBED", 5000)
    count = made_up_words(random.Random(1))
    rows = spark.createDataFrame(list(count.items()), "word string, n long").repartition(3)
    got = spellings.group_spellings(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(count) and {tuple(r) for r in got} == groups(count)


def test_counts_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spellings, "SEARCHED_CHARS", 50)
    monkeypatch.setattr(spellings, "COUNTED_WORDS", 3)
    texts = [None, "", "Élan ÉTUDES_études 12", *["Balloon balloons×x BALLOON, naïveté" * 9] * 3, "z" * 400 + " balloon"]
    want: Counter[str] = Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc}:{word}".encode())
            want[word if h % 3 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    got = spellings.count_words(documents(spark, texts), spellings.with_slips(3)).collect()
    assert {(r.word, r.n) for r in got} == {(w, n) for w, n in want.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    assert spellings.group_spellings(spellings.count_words(documents(spark, empty=True))).count() == 0
