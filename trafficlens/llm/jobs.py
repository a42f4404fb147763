"""Corpus jobs over a data folder: each takes ``(spark, data_folder)`` and returns a DataFrame
with one row for each document or vector."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficlens.llm import (bpe, byte_tokens, decontamination, embeddings, hard_negatives as negatives, languages,
                             licences, quality, sharding, simhash, spellings, token_files, toxicity)
from trafficlens.llm.frames import read_corpus, remainder_of_id
from trafficlens.session import checkpoint_dir

SHARDS = 16


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 16, its slot there, and its shard once a 17th is added."""
    tree = sharding.shard_tree(SHARDS)
    return sharding.assign_shards(read_corpus(spark, root), tree, sharding.add_shard(tree, SHARDS))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again."""
    return bpe.round_trip(read_corpus(spark, root).select("doc_id", "text"), tokenizer_path()).drop("text")


def token_archive(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every document's token ids, ended by id 2, to ORC files and read them back. Without
    ``path`` the files go to a new folder in the cluster's checkpoint folder."""
    docs = read_corpus(spark, root)
    path = path or f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=2, files=token_files.files_for(docs))
    return token_files.read_token_files(spark, path)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates (3-word shingles, 2 bits)."""
    return simhash.near_duplicates(read_corpus(spark, root))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark: windows of ten words, or shorter items."""
    marked = decontamination.mark_contamination(
        read_corpus(spark, root).select("doc_id", "text"), read_corpus(spark, root, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "longest_match", "match_start")


def licence_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan(read_corpus(spark, root))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links of a cosine of 0.9 or more and its group."""
    return embeddings.near_duplicate_vectors(read_corpus(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score. A quarter of the labels is held out of fitting."""
    docs = read_corpus(spark, root).select("doc_id", "text")
    held_out = remainder_of_id(4) == 2
    model = quality.fit_quality(docs, read_corpus(spark, root, "labels"), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", quality.predicted().alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score. A fifth of the labels is held out of fitting."""
    docs = read_corpus(spark, root).select("doc_id", "text")
    held_out = remainder_of_id(5) == 0
    model = toxicity.fit_toxicity(docs, read_corpus(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", toxicity.predicted().alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's main language. A third of the documents is held out of learning."""
    docs = read_corpus(spark, root)
    held_out = remainder_of_id(3) == 1
    model = languages.fit_languages(docs, ~held_out)
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def byte_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document in the vocabulary for many languages, encoded
    and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_tokens.encode(read_corpus(spark, root).select("doc_id", "text"), ranks).drop("text")
    return byte_tokens.decode(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_tokens.listed(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with its more common spelling, after one in 199 of the
    words of each document has lost a letter."""
    return spellings.group_spellings(spellings.count_words(read_corpus(spark, root), spellings.with_slips(199)))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. One label in seven is moved on by one, which
    stands for labelling errors."""
    vectors = read_corpus(spark, root, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0)
