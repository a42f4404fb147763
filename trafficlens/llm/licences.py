"""Find licence phrases and notices by diagonal voting of word pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trafficlens.llm.frames import append_columns
from trafficlens.llm.words import find_words, hash_spans, scramble

#: Phrases that name a licence, with its label. They count wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that may be quoted with a few words changed, added or left out.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license": "gpl",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

GRAM = 2
#: Diagonals of a notice that lie this close belong to one quotation.
DRIFT = 3
#: A quotation may differ from its notice by one word for so many word pairs, so a short
#: notice, which may differ from another by its version only, must be there in full.
PAIRS_FOR_A_CHANGE = 10
#: Rows made in one step for repeated documents.
COPIES_AT_ONCE = 10_000
#: Stands before the runs of each document, so that documents without a match keep a row.
MARK = 0


def gram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``GRAM`` words, row offsets of the runs, and words of each row."""
    words = find_words(texts)
    h = hash_spans(words.data, words.starts, words.ends)
    grams = np.zeros(max(len(h) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        grams = scramble(grams + h[i:i + len(grams)])
    runs = np.maximum(words.counts - GRAM + 1, 0)
    before = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(runs)), runs)
    return grams[words.first[row] + np.arange(before[-1]) - before[row]], before, words.counts


def template_grams(spark, templates: dict[str, str], notice: bool) -> DataFrame:
    """One row for each word pair of each template: a table of the size of the word lists above."""
    texts = list(templates)
    grams, before, _ = gram_hashes(pa.array(texts))
    rows = [(int(grams[k].view(np.int64)), k - int(before[t]), texts[t], templates[texts[t]],
             int(before[t + 1] - before[t]), notice)
            for t in range(len(texts)) for k in range(before[t], before[t + 1])]
    return spark.createDataFrame(
        rows, "gram long, place int, template string, label string, grams int, notice boolean")


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Verified quotations: one row for each document and quotation with ``key``, ``n_words``,
    ``template``, ``label``, ``notice``, ``first_word``, ``last_word`` (where it starts and
    ends, from 0), ``coverage`` and ``copies``; and one row without a template for each document.

    Every run of two words is joined to the templates' runs. A match votes for its diagonal:
    the word where the template would begin. A phrase stands where all its runs vote for one
    diagonal. For a notice, neighbouring diagonals are merged, as changed words shift the
    rest, and the span is kept if it holds enough of the notice and isn't much longer than it.
    Null and empty texts have no words and no quotations. Rows that repeat a key, or have none,
    and have the same text are one document here, and ``copies`` counts them.
    """
    spark = docs.sparkSession

    def make():
        def compute(texts: pa.Array) -> list:
            grams, before, words = gram_hashes(texts)
            marked = np.insert(grams.view(np.int64), before[:-1], MARK)
            lists = pa.ListArray.from_arrays(pa.array(before + np.arange(len(before)), pa.int32()), pa.array(marked))
            return [words, lists]

        return compute

    runs = append_columns(docs.select(F.col(key), F.col(text).alias("_text")), "n_words long, runs array<long>",
                          make, "_text")
    runs = runs.select(
        key, F.xxhash64("_text").alias("body"), "n_words", F.posexplode("runs").alias("at", "gram")).withColumn("at", F.col("at") - 1)
    templates = template_grams(spark, PHRASES if phrases is None else phrases, False).unionByName(
        template_grams(spark, NOTICES if notices is None else notices, True))
    votes = runs.join(F.broadcast(templates), "gram", "left").where(
        F.col("template").isNotNull() | (F.col("at") < 0))
    document = [key, "body", "n_words"]
    kind = ["template", "label", "grams", "notice"]
    lines = votes.groupBy(*document, *kind, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count_distinct("at").alias("votes"), F.count(F.lit(1)).alias("rows"), F.min("at").alias("low"),
        F.max("at").alias("high"))
    lines = lines.where(F.col("template").isNull() | (F.col("votes") == F.col("grams"))
                        | (F.col("notice") & (F.col("votes") > 1)))
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    opens = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT) | ~F.col("notice"), F.lit(True))
    spans = lines.withColumn("opens", opens).withColumn("span", F.sum(F.col("opens").cast("int")).over(along))
    found = spans.groupBy(*document, *kind, "span").agg(
        F.sum("votes").alias("votes"), (F.sum("rows") / F.sum("votes")).cast("long").alias("copies"),
        F.min("low").cast("long").alias("first_word"),
        (F.max("high") + GRAM - 1).cast("long").alias("last_word"))
    share = F.when(F.col("template").isNotNull(), F.least(F.col("votes") / F.col("grams"), F.lit(1.0)))
    length = F.col("last_word") - F.col("first_word") + 1
    changes = F.floor(F.col("grams") / PAIRS_FOR_A_CHANGE)
    right = (F.col("votes") >= F.col("grams") - GRAM * changes) & (length <= F.col("grams") + GRAM - 1 + DRIFT)
    return found.where(F.col("template").isNull() | ~F.col("notice") | right).select(
        *document, "template", "label", "notice", F.when(F.col("template").isNotNull(), F.col("first_word"))
        .alias("first_word"), F.when(F.col("template").isNotNull(), F.col("last_word")).alias("last_word"),
        share.alias("coverage"), "copies")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``n_words``, ``n_base`` (places of the phrases), the
    smallest and largest of their starts, ``base_labels`` (of the phrases), ``labels`` (of phrases
    and notices) and ``score``: the largest share of a phrase or notice that a quotation holds."""
    base = F.col("template").isNotNull() & ~F.col("notice")
    joined = [F.array_join(F.array_sort(F.collect_set(c)), ",") for c in (F.when(base, F.col("label")), F.col("label"))]
    found = find_licences(docs, key, text).groupBy(key, "body").agg(
        F.first("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"), F.max("copies").alias("copies"))
    # Two steps, so that no list of copies gets long.
    blocks = found.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("copies"), F.lit(COPIES_AT_ONCE))))
    last = F.least(F.col("start") + COPIES_AT_ONCE - 1, "copies")
    return blocks.withColumn("copy", F.explode(F.sequence("start", last))).drop("body", "copies", "start", "copy")
