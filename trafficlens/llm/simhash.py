"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from trafficlens.llm.frames import append_columns, keep_table
from trafficlens.llm.words import NOT_SPACE, find_words, runs_of_words
from trafficlens.operators.graph import connected_components

SEED = 42
#: Fingerprints that share an index entry and are still compared pair by pair.
PAIRWISE = 200


def fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """64-bit SimHash of every text. Words end at ASCII white space and are compared in lower
    case (A-Z); a bit is set if more than half the shingles' XXH64 values have it. A text of
    fewer words is one shingle, one without words has fingerprint 0."""
    words = find_words(texts, NOT_SPACE)
    length = words.ends - words.starts
    spaced = np.full(int(length.sum()) + len(length), 32, np.uint8)
    starts = np.cumsum(length + 1) - length - 1
    inside = NOT_SPACE[words.data]
    place = np.repeat(starts - (np.cumsum(length) - length), length) + np.arange(length.sum())
    spaced[place] = words.data[inside]
    head, last, before = runs_of_words(words, shingle_words)
    joined, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[head].tolist(), (starts[last] + length[last]).tolist())),
                         np.uint64, len(head))
    filled = np.flatnonzero(np.diff(before))
    out = np.zeros(len(words.first) - 1, np.uint64)
    if len(filled):
        for bit in range(64):
            votes = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int32), before[filled])
            out[filled] |= (2 * votes > np.diff(before)[filled]).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    return append_columns(docs, f"{name} long",
                          lambda: lambda texts: [fingerprints(texts, shingle_words)], text)


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values of ``prints`` whenever
    a chain of pairs with at most ``max_bits`` differing bits does.

    The 64 bits are cut into max_bits // 2 + 1 segments, so in a close pair one segment differs
    by at most one bit. Each fingerprint is indexed under every segment with every single bit of
    it left out; a close pair meets in an equality join and is verified on all 64 bits. Where
    more than ``PAIRWISE`` fingerprints share an entry, as within a large group of near copies,
    they aren't paired: their spheres of half the distance are, and fingerprints that meet in a
    point of such a sphere are linked to the smallest one there.
    """
    segments = max_bits // 2 + 1
    bounds = [round(64 * i / segments) for i in range(segments + 1)]
    keys = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            keep = mask & ~(1 << bit)
            keep -= (keep >> 63) << 64
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"),
                                 F.col("fingerprint").bitwiseAND(F.lit(keep).cast("long")).alias("rest")))
    variants = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    counted = (variants.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bit", "rest")))
               .where(F.col("n") > 1))
    counted = keep_table(counted, "simhash-index")
    few = counted.where(F.col("n") <= PAIRWISE)
    pairs = few.select("bit", "rest", F.col("fingerprint").alias("a")).join(
        few.select("bit", "rest", F.col("fingerprint").alias("b")), ["bit", "rest"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    crowded = counted.where(F.col("n") > PAIRWISE).select("fingerprint").distinct()
    return pairs.select("a", "b").unionByName(_sphere_links(crowded, max_bits)).distinct()


def _sphere_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints to the smallest one within reach of a common point: a point that differs
    from each by half of ``max_bits``, or by one more from one of them where that is odd."""
    ones = [(1 << i) - ((i == 63) << 64) for i in range(64)]
    points = prints.select("fingerprint", F.col("fingerprint").alias("point"))
    for _ in range(max_bits // 2):
        flipped = F.array(F.col("point"), *[F.col("point").bitwiseXOR(F.lit(x).cast("long")) for x in ones])
        points = points.select("fingerprint", F.explode(flipped).alias("point")).distinct()
    low = points.groupBy("point").agg(F.min("fingerprint").alias("a"))
    links = points.join(low, "point")
    if max_bits % 2:  # the second end may lie one bit further away
        flipped = F.array(*[F.col("point").bitwiseXOR(F.lit(x).cast("long")) for x in ones])
        wider = points.select("fingerprint", F.explode(flipped).alias("point"))
        links = links.unionByName(wider.join(low, "point"))
    return links.where(F.col("a") != F.col("fingerprint")).select("a", F.col("fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document:
    the smallest key that links of at most ``max_bits`` bits reach, its own included.

    Equal fingerprints form one class, so a group of copies is one row in the search. Null and
    empty texts have fingerprint 0 and are linked like any other; repeated rows stay repeated;
    null keys are in a group but never name it, unless it has no other.
    """
    prints = keep_table(with_fingerprint(docs.select(F.col(key), F.col(text).alias("_text")), shingle_words, "_text")
                        .select(key, "fingerprint"), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    classes = keep_table(classes, "simhash-classes")
    labels = connected_components(near_links(classes, max_bits), "a", "b")
    grouped = classes.join(labels, classes.fingerprint == labels.node).select("fingerprint", "label", "least")
    lowest = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    linked = grouped.join(lowest, "label").select("fingerprint", "component_id")
    named = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a number) of one document of each group of near duplicates: of
    those with the smallest key, the one with the smallest fingerprint. Documents without a key
    link others but are never the one."""
    prints = with_fingerprint(docs.select(F.col(key), F.col(text).alias("_text")), shingle_words, "_text")
    classes = keep_table(prints.groupBy("fingerprint").agg(F.min(key).alias(key)), "simhash-classes")
    labels = connected_components(near_links(classes, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    return classes.join(labels, "fingerprint", "left").where(F.col(key).isNotNull()).groupBy(
        F.coalesce("label", "fingerprint").alias("group")).agg(
        F.min(F.struct(key, "fingerprint")).alias("first")).select("first.*")
