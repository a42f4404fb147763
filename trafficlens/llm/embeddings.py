"""Near-duplicate embeddings through spherical-cap filters."""

from __future__ import annotations

from math import acos, ceil, pi, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from trafficlens.llm.frames import keep_table
from trafficlens.operators.graph import connected_components

#: Caps that a pair of exactly the least similarity shares on average. By chance a pair shares
#: none about once in a thousand times.
SHARED_CAPS = 20
#: Independent codes that the caps are dealt over, as the caps of one code depend on each other.
CODES = 16
#: Vectors that fall into one cap on average. More vectors get more caps, not larger ones.
CAP_VECTORS = 256
SKETCH_BITS = 128
SEED = 20


def plan_caps(vectors: int, least: float) -> tuple[int, float]:
    """Directions in each half of the code, and the height above which a vector is in a cap.

    Heights are in standard deviations of a random direction's product with a unit vector. A
    pair of the least similarity meets in a given cap of its first vector with a chance that
    falls with the height, so higher caps need more of them for each vector.
    """
    normal, caps = NormalDist(), 2.0 * SHARED_CAPS
    for _ in range(50):
        directions = max(8, ceil(sqrt(vectors * caps / CAP_VECTORS / CODES)))
        height = normal.inv_cdf(1 - min(caps / CODES / directions ** 2, 0.4))
        typical = height + 1 / max(height, 1.0)
        both = normal.cdf((least * typical - height) / sqrt(1 - least * least))
        caps = (caps + SHARED_CAPS / both) / 2
    return directions, height


def decode_caps(units: np.ndarray, directions: int, height: float) -> list[np.ndarray]:
    """All caps that each unit vector is in, over all codes.

    A cap's direction joins one of ``directions`` random directions of the first half of the
    dimensions with one of the second half. A vector's product with it is the sum of two partial
    products; with one half sorted, only the sums above ``height`` are listed.
    """
    size = units.shape[1]
    half = max(1, size // 2)
    found: list[list[np.ndarray]] = [[] for _ in units]
    for code in range(CODES):
        random = np.random.default_rng([SEED, size, code])
        codes, turned = random.standard_normal((directions, size)), units[:, random.permutation(size)]
        first, second = turned[:, :half] @ codes[:, :half].T, turned[:, half:] @ codes[:, half:].T
        for caps, a, b in zip(found, first, second):
            order = np.argsort(-b)
            n = np.searchsorted(-b[order], a - height, "left")
            left = np.repeat(np.arange(directions), n)
            right = order[np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)]
            caps.append((code * directions + left) * directions + right)
    return [np.concatenate(caps) for caps in found]


def sketch(units: np.ndarray) -> np.ndarray:
    """On which side of ``SKETCH_BITS`` random planes each vector lies, as 64-bit words."""
    planes = np.random.default_rng([SEED + 1, units.shape[1]]).standard_normal((SKETCH_BITS, units.shape[1]))
    return np.packbits(units @ planes.T > 0, axis=1).view(np.int64)


def index_caps(classes: DataFrame, directions: int, height: float) -> DataFrame:
    """``class_id``, ``size``, ``sketch0``, ``sketch1`` and one row for each ``cap``."""
    schema = T.StructType([classes.schema["class_id"], *T.StructType.fromDDL(
        "size int, sketch0 long, sketch1 long, caps array<long>")])

    def run(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for part in np.array_split(rows, max(1, len(rows) // 1000)):
                    taken = batch.take(pa.array(part))
                    units = taken.column(1).flatten().to_numpy().astype(np.float64).reshape(len(part), size)
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    bits, caps = sketch(units), decode_caps(units, directions, height)
                    yield pa.RecordBatch.from_arrays(
                        [taken.column(0), pa.array(np.full(len(part), size, np.int32)), pa.array(bits[:, 0]),
                         pa.array(bits[:, 1]), pa.array([c.tolist() for c in caps], pa.list_(pa.int64()))],
                        names=schema.names)

    return classes.select("class_id", "vector").mapInArrow(run, schema).select(
        "class_id", "size", "sketch0", "sketch1", F.explode("caps").alias("cap"))


def similar_classes(classes: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs ``a`` < ``b`` of different vectors whose cosine is at least ``least``, with the
    ``name`` of both.

    Vectors in the same cap are joined if their sketches are close enough for a pair of that
    similarity, with a margin of 5.5 standard deviations; every pair found is verified with the
    cosine of the whole vectors in double precision.
    """
    directions, height = plan_caps(classes.count(), least)
    caps = index_caps(classes, directions, height)
    chance = acos(least) / pi
    far = round(SKETCH_BITS * chance + 5.5 * sqrt(SKETCH_BITS * chance * (1 - chance)))
    a, b = (caps.select("cap", "size", *[F.col(c).alias(f"{c}_{side}") for c in ("class_id", "sketch0", "sketch1")])
            for side in "ab")
    apart = sum((F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in ("sketch0", "sketch1")), F.lit(0))
    pairs = a.join(b, ["cap", "size"]).where((F.col("class_id_a") < F.col("class_id_b")) & (apart <= far)).select(
        F.col("class_id_a").alias("a"), F.col("class_id_b").alias("b")).distinct()
    # Each vector times a power of two, which is exact, so that no product is too large or small.
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    scale = F.pow(F.lit(2.0), F.least(-F.floor(F.log2(largest)), F.lit(1000)))
    for side in "ab":
        pairs = pairs.join(classes.select(
            F.col("class_id").alias(side), F.struct("vector", scale.alias("scale")).alias(f"v{side}"),
            F.col("name").alias(f"name_{side}")), side)

    def dot(x, y):
        return F.aggregate(F.zip_with(x["vector"], y["vector"], lambda p, q: p * x["scale"] * (q * y["scale"])),
                           F.lit(0.0), lambda total, p: total + p)

    a, b = F.col("va"), F.col("vb")
    cosine = dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))
    return pairs.where(cosine >= least).select("a", "b", "name_a", "name_b")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """One row for each vector: ``key``, ``n_links`` (other vectors with a cosine of at least
    ``least``), ``component_id`` (the smallest key that links reach) and ``kept`` (it is its own
    component's smallest).

    Equal vectors form one class, so a large group of copies is one row in the search. Keys only
    name the components: vectors without a key, or with one that others have too, link like any
    other. A null key names a component only if it has no other, and then all its vectors are
    ``kept``, as are vectors that share the smallest key. Vectors
    that are null, empty or zero or hold a null, infinite or undefined component link with
    nothing; vectors of different lengths don't link with each other.
    """
    value = F.col(vector)
    usable = F.coalesce(value.isNotNull() & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False))
    given = vectors.select(F.col(key), F.when(usable, value).alias("vector"))
    classes = keep_table(given.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min(key).alias("least_key"), F.count(F.lit(1)).alias("copies")).withColumn(
        "class_id", F.monotonically_increasing_id()), "vector-classes")
    # Names sort by key, null last, so the smallest name of a component holds its smallest key.
    name = F.struct(F.col("least_key").isNull().alias("keyless"), "least_key", "class_id")
    links = keep_table(similar_classes(classes.withColumn("name", name), least), "vector-links")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = both.join(classes.select(F.col("class_id").alias("b"), "copies"), "b").groupBy("a").agg(
        F.sum("copies").alias("linked"))
    components = connected_components(links, "name_a", "name_b").select(
        "node.class_id", F.col("label.least_key").alias("component_id"))
    named = (classes.join(counts.withColumnRenamed("a", "class_id"), "class_id", "left")
             .join(components, "class_id", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "least_key").alias("component_id")))
    return given.join(named, "vector", "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", key).alias("component_id"),
        F.coalesce("component_id", key).eqNullSafe(F.col(key)).alias("kept"))
