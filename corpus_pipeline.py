"""Clean a corpus for training: drop toxic and poor documents, near duplicates and copies of
benchmark passages, then encode what is left.

Each stage takes ``(spark, docs, data_folder)`` and returns a DataFrame. ``run`` writes the result
of each stage as Parquet in the cluster's checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficlens.llm import bpe, decontamination, jobs, quality, simhash, toxicity
from trafficlens.llm.frames import keep_table, read_corpus, remainder_of_id

#: Name of the score while a stage decides; the documents' own columns stay as they are.
SCORE = "_stage_score"
#: Name of the fingerprint while near duplicates are dropped.
PRINT = "_stage_print"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject."""
    model = toxicity.fit_toxicity(read_corpus(spark, root), read_corpus(spark, root, "labels"), remainder_of_id(5) != 0)
    return toxicity.score_toxicity(docs, model, SCORE).where(toxicity.predicted(SCORE) == 0).select(*_own(docs))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality.fit_quality(read_corpus(spark, root), read_corpus(spark, root, "labels"), remainder_of_id(4) != 2)
    return quality.score_quality(docs, model, SCORE).where(quality.predicted(SCORE) == 1).select(*_own(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Different texts
    that share an id are different documents; documents without an id can't be told apart and all
    stay."""
    kept = simhash.first_of_groups(docs).withColumnRenamed("fingerprint", PRINT)
    marked = simhash.with_fingerprint(docs.where(F.col("doc_id").isNotNull()), name=PRINT)
    named = marked.join(kept, ["doc_id", PRINT], "left_semi").dropDuplicates(["doc_id", PRINT])
    return named.select(*_own(docs)).unionByName(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that share no passage with the benchmark."""
    return decontamination.remove_contaminated(docs, read_corpus(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and checksums of every document left, encoded and decoded again."""
    return bpe.round_trip(docs.select("doc_id", "text"), jobs.tokenizer_path()).drop("text")


def _own(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
