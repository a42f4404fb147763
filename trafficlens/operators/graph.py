"""Connected components of an undirected edge list, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trafficlens.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its component: columns ``node`` and ``label``.

    Large-star and small-star contraction: in turn, every node links its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds grows with the
    logarithm of a component's diameter, and the loop runs until an edge list stays as it was,
    which only a forest of stars does. Edges never multiply, and no node's neighbours are
    gathered: a hub is pre-aggregated before each shuffle, and adaptive execution can split
    its joins. Each round is a reliable checkpoint, which cuts lineage and survives lost
    executors. Edges with a null end are left out; a node linked to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    e = given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = e.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("label"))
    e, before = e.where(F.col("a") != F.col("b")), None
    while True:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        e = both.where(F.col("b") > F.col("a")).join(low, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = e.groupBy("a").agg(F.min("b").alias("low"))
        e = (e.join(low, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
             .unionByName(low.withColumnRenamed("low", "b")).distinct().checkpoint())
        now = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = e.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label")).unionByName(alone) \
        .groupBy("node").agg(F.min("label").alias("label"))
