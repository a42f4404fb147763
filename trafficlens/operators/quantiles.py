"""Exact quantiles per group, also of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Cells per doubling of a value. A group has at most 64 times as many cells.
CELLS = 1000


def cell_of(value: Column) -> Column:
    """Number of the cell that holds a value of 0 or more; larger values never lie in lower cells."""
    return F.floor(F.log2(value.cast("double") + 1) * CELLS)


def exact_quantiles(counts: DataFrame, keys: list[str], percents: dict[str, int],
                    value: str = "value", n: str = "n") -> DataFrame:
    """For each group of ``keys`` and each name in ``percents``, the smallest value that at least so
    many percent of the group's values don't exceed.

    ``counts`` holds values of 0 or more, each standing for ``n`` equal ones; a value may come in
    several rows. Null values don't count, and groups without any are left out. Values are summed up
    in cells first. The cells of a group are few and tell which one holds the wanted rank, so only
    that cell's values are put in order.
    """
    counts = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(n).alias("_n")).withColumn(
        "_cell", cell_of(F.col(value)))
    group = Window.partitionBy(*keys)
    ranks = F.array(*[F.struct(F.lit(name).alias("_name"), F.ceil(F.col("_total") * percent / 100).alias("_rank"))
                      for name, percent in percents.items()])
    cells = counts.groupBy(*keys, "_cell").agg(F.sum("_n").alias("_in")).select(
        *keys, "_cell", "_in", F.sum("_in").over(group).alias("_total"),
        F.sum("_in").over(group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"))
    wanted = cells.select(*keys, "_cell", "_upto", (F.col("_upto") - F.col("_in")).alias("_before"), F.inline(ranks)).where(
        (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_upto")))
    order = Window.partitionBy(*keys, "_cell", "_name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(wanted, [*keys, "_cell"]).withColumn("_here", F.col("_before") + F.sum("_n").over(order)).where(
        F.col("_here") >= F.col("_rank"))
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name)
                                        for name in percents])
