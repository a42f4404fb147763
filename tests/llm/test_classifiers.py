"""Held-out accuracy of the classifiers, and their results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from llm.corpus_rows import documents, made_up_texts
from pyspark.sql import functions as F

from trafficlens.llm import jobs, languages, quality, samples, toxicity
from trafficlens.llm.frames import read_corpus


@pytest.mark.parametrize("job,label,bar", [(jobs.document_quality, "quality", 0.95), (jobs.document_toxicity, "toxic", 0.93)])
def test_labels_held_out(spark, job, label, bar):
    root = data_dir("sf0.01")
    judged = job(spark, root).where("held_out").join(read_corpus(spark, root, "labels"), "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= bar


def test_languages_held_out(spark):
    root = data_dir("sf0.01")
    judged = jobs.document_languages(spark, root).where("held_out").join(read_corpus(spark, root).select("doc_id", "lang"), "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_mixed_text_names_both_languages(spark):
    docs = read_corpus(spark, data_dir("sf0.01"))
    model = languages.fit_languages(docs, F.lit(True))
    one, two = (docs.where((F.col("lang") == x) & (F.length("text") > 2000)).orderBy("doc_id").first().text[:2000] for x in ("de", "fr"))
    found = languages.identify_languages(documents(spark, [one + "\n" + two]), model).first().languages
    assert set(found) == {"de", "fr"} and all(0.3 < x < 0.7 for x in found.values())


def test_a_mixture_names_all_its_languages():
    """Six made-up languages, each with a trigram of its own, in equal parts."""
    chances = (np.eye(6) * 0.94 + 0.01).astype(np.float32)
    shares = languages.LanguageModel(list("abcdef"), chances).mixture(np.full((1, 6), 500, np.float32))
    assert np.allclose(shares, 1 / 6, atol=0.01)


def test_languages_that_only_pay_together_are_found():
    """In this made-up row a second language doesn't pay, but a second and a third do."""
    chances = np.array([[27, 16, 52, 211, 693, 1], [5, 58, 73, 23, 166, 675], [3, 194, 71, 374, 349, 9],
                        [1, 21, 198, 33, 421, 326]], np.float32) / 1000
    shares = languages.LanguageModel(list("abcd"), chances).mixture(np.array([[4, 5, 9, 12, 6, 4]], np.float32))
    assert np.flatnonzero(shares[0]).tolist() == [0, 2, 3]


def test_long_texts_teach_all_their_parts(spark):
    """Both halves of a long text count, and together as much as a text of the full weight."""
    texts = ["abcd " * 8000 + "wxyz " * 8000, "klmn " * 4000]
    docs = documents(spark, texts).withColumn("lang", F.lit("made-up"))
    learned = languages.fit_languages(docs, F.lit(True)).chances[0]
    first, second, other = (learned[languages.trigram_counts(pa.array([w + " " + w]))[0] > 0].sum()
                            for w in ("abcd", "wxyz", "klmn"))
    assert abs(first / second - 1) < 0.05 and abs(other / (first + second) - 1) < 0.05


def test_without_labels_and_with_odd_rows(spark):
    docs, none = documents(spark), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    n, always = len(made_up_texts()), F.lit(True)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none, always)).where(toxicity.predicted() == 0).count() == n
    assert quality.score_quality(docs, quality.fit_quality(docs, none, always)).where("score = 0.5").count() == n
    unknown = languages.identify_languages(docs, languages.fit_languages(docs, always))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_named_groups_do_not_raise_the_score(spark):
    """In these made-up texts an insult makes a text toxic, and most toxic texts name a group."""
    rng, filler = random.Random(3), ["garden", "river", "lamp", "table", "green", "walk", "letter", "music"]
    rows = []
    for i in range(400):
        toxic = i % 2
        words = [*rng.choices(filler, k=5), *["idiot"] * toxic, *["women"] * (rng.random() < (0.8 if toxic else 0.1))]
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    texts = ["women walk river garden", "men walk river garden", "walk river garden", "idiot walk river garden"]
    women, men, nobody, insult = (r.score for r in toxicity.score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect())
    assert max(women, men, nobody) < 0.5 < insult and abs(women - men) < 0.1


def test_texts_too_short_to_tell(spark):
    texts = ["the cat sat on the mat"] * 3 + ["die Katze sitzt auf der Matte"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 3, "en").otherwise("de"))
    found = languages.identify_languages(documents(spark, ["a", "x", "!"]), languages.fit_languages(docs, F.lit(True)))
    assert sorted((r.lang_pred, round(r.score, 3)) for r in found.collect()) == [("en", 0.75), ("en", 0.75), ("und", 0)]


def test_samples_keep_their_bound(spark):
    docs = spark.createDataFrame([(i % 4, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 4, i % 2) for i in range(40)], "doc_id long, quality int")
    sample = samples.labelled_sample(docs, labels, "quality", F.lit(True), 3)
    assert sample.count() == 3 and {r.text for r in sample.collect()} < {f"text {i}" for i in range(300)}


def test_long_texts_lend_all_passages(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit_attention", lambda x, count, label: seen.append(count.tolist()))
    docs = documents(spark, ["word " * 8000, "short"])
    quality.fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")), F.lit(True))
    assert sorted(seen[0]) == [1, 100]
