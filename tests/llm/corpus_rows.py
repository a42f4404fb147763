"""Small documents made up for the tests, with odd rows: null, empty, very long and repeated."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, score double, items string, shard int"


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up_texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    word = ["river", "Stone", "über", "漢字", "lamp", "a", "the", "x1", "don't", "cloud,", "end."]

    def text(n):
        return " ".join(rng.choice(word) for _ in range(n))

    base = text(60)
    near = base.replace("river", "brook", 1)
    return [None, "", " ", "!!! ...", "one", "one two", base, base, near, text(9), text(10), text(3000),
            "a" * 40_000, "under the MIT License, mit license; CC BY 4.0\n\nApache\tLicense", *[text(40) for _ in range(12)]]


def documents(spark, texts=None, empty: bool = False):
    """Documents whose extra columns share names with columns that the operators add."""
    rows = [] if empty else [(i, t, None, 9.0, "own", 77) for i, t in enumerate(texts or made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
