"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents for which ``learn``
    holds, chosen by a hash of the key; rows without a label or key are left out.

    Only keys and labels are ordered; the texts of the chosen documents are looked up after. Of
    documents that share a key, the text that sorts first stands for all.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & learn)
              .select(key, F.col(label).cast("int").alias("_label")).distinct()
              .join(docs.select(key), key, "left_semi")
              .orderBy(F.xxhash64(key), key, "_label").limit(most))
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text")).join(chosen, key)
    return texts.groupBy(key, F.col("_label").alias("label")).agg(F.min("_text").alias("text")).select("text", "label")
