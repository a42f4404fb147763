"""Every stage of the corpus pipeline on odd rows, and the whole of it on a small corpus."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from conftest import data_dir
from llm.corpus_rows import documents, made_up_texts
from pyspark.sql import functions as F

from trafficlens.llm.frames import read_corpus

FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.mark.parametrize("name,stage", FILTERS, ids=[name for name, _ in FILTERS])
def test_filters_keep_rows_as_they_are(spark, name, stage):
    """Null ids and texts, repeated rows and columns named like a score go through a filter
    unchanged or not at all, and an empty table stays empty."""
    docs = documents(spark)
    docs = docs.unionByName(docs.where("doc_id = 9")).unionByName(docs.where("doc_id = 10").withColumn("doc_id", F.lit(None)))
    kept = stage(spark, docs, data_dir("sf0.001"))
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert Counter(kept.collect()) <= Counter(docs.collect())
    assert stage(spark, docs.limit(0), data_dir("sf0.001")).count() == 0


def test_near_duplicates_leave_one_of_each_group(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark), data_dir("sf0.001"))
    ids = {r.doc_id for r in kept.collect()}
    assert 6 in ids and 7 not in ids  # equal texts
    assert 0 in ids and ids.isdisjoint({1, 2})  # null, empty and blank texts are one group


def test_near_duplicates_tell_texts_with_one_id_apart(spark):
    one, two, three = made_up_texts()[9:12]
    rows = [(1, one), (1, two), (1, two + " "), (2, one), (2, three), (3, three)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id, r.text.strip()) for r in kept.collect()) == sorted(
        [(1, one), (1, two), (2, three)])


def test_encoding_counts_every_row(spark):
    encoded = corpus_pipeline.encode(spark, documents(spark), data_dir("sf0.001"))
    assert encoded.count() == len(made_up_texts()) and encoded.where("doc_id = 0").first().n_tokens == 0
    assert corpus_pipeline.encode(spark, documents(spark, empty=True), data_dir("sf0.001")).count() == 0


def test_clean_documents_reach_the_end(spark):
    """A document without a fault by its labels is only lost to its near copies or the benchmark."""
    root = data_dir("sf0.001")
    clean = read_corpus(spark, root).join(read_corpus(spark, root, "labels").where("quality = 1 AND toxic = 0"), "doc_id")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor):
        assert stage(spark, clean, root).count() >= 0.95 * clean.count()
    ids = [r.doc_id for r in corpus_pipeline.run(spark, root).collect()]
    assert ids and len(ids) == len(set(ids))
