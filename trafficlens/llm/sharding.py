"""Assign documents to shards through a weighted tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Parts that the numbering of one shard is dealt over; each is sorted by a task of its own.
SLOT_PARTS = 1024


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. ``shard`` is its number if it is a shard, ``weight`` its share
    among its siblings; an inner node without a weight weighs what its children weigh."""

    name: Hashable
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float | None = None

    @property
    def weight(self) -> float:
        return self.own_weight if self.own_weight is not None else sum(c.weight for c in self.children)


def shard_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Node:
    """An even tree: ``per_rack`` shards in a rack, ``racks`` racks in a region. The last rack
    and region may hold fewer shards, and then weigh less."""
    leaves = [Node(f"shard{i}", shard=i, own_weight=1.0) for i in range(shards)]
    for level, width in (("rack", per_rack), ("region", racks)):
        leaves = [Node(f"{level}{i // width}", tuple(leaves[i:i + width]))
                  for i in range(0, len(leaves), width)]
    return Node("root", tuple(leaves))


def add_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """Open a new region for one more shard. No older subtree changes its weight, so rows only
    move into the new shard."""
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    region = Node(f"region-of-{shard}", (Node(f"rack-of-{shard}", (leaf,)),))
    return replace(tree, children=(*tree.children, region))


def draw_shard(key: Column, node: Node, path: str = "") -> Column:
    """Descend from ``node``: at each level the child with the smallest exponential draw wins.

    A child's draw is -ln(u) / weight, with u hashed from the key and the child's path. It wins
    with a probability in proportion to its weight, and a changed weight leaves the draws of all
    siblings as they were: keys move only into a child that gained weight or out of one that
    lost some.
    """
    if node.shard is not None:
        return F.lit(node.shard)
    children = [(c, f"{path}/{c.name}") for c in node.children if c.weight > 0]
    if len(children) == 1:
        return draw_shard(key, *children[0])
    draws = []
    for place, (child, at) in enumerate(children):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(at), key), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        draws.append(F.struct((-F.log(u) / F.lit(float(child.weight))).alias("draw"),
                              F.lit(place).alias("place")))
    best = F.least(*draws)["place"]
    chosen = F.when(best == 0, draw_shard(key, *children[0]))
    for place, (child, at) in enumerate(children[1:], 1):
        chosen = chosen.when(best == place, draw_shard(key, child, at))
    return chosen


def assign_shards(docs: DataFrame, tree: Node, grown: Node | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row for each document: its key, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (its place in the shard, without gaps from 0)
    and ``grown_shard`` (its shard in the tree ``grown``, null without one).

    Only the key decides on the shard. A null text has size 1 and the checksum of an empty text;
    equal keys, null ones too, share a shard and get slots of their own; an empty table gives an
    empty result. Other columns of ``docs`` are ignored. A first pass over the keys alone counts
    the rows of each part of a shard, so that no task has to order a whole shard.
    """
    part = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_PARTS)).cast("int")
    placed = docs.select(F.col(key), draw_shard(F.col(key), tree).cast("int").alias("shard"), part.alias("part"))
    parts = placed.groupBy("shard", "part").count()
    ahead = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("offset"))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        draw_shard(F.col(key), tree).cast("int").alias("shard"),
        (draw_shard(F.col(key), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        part.alias("part"))
    within = Window.partitionBy("shard", "part").orderBy(key, "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["shard", "part"])
            .select(key, "size", "text_crc32", "law", "shard",
                    (F.col("place") + F.col("offset")).cast("long").alias("slot"), "grown_shard"))
