"""Group vectors of 64 small integers around centroids with exact bit arithmetic.

A vector is stored as bit planes: bit b of its 64 components makes one 64-bit
word, so nine words hold components of nine bits.  The dot product of two
vectors is the sum, over all pairs of planes, of the bits they have in common,
each counted with the weight of both planes.  Distances follow from dot
products and are exact, so the groups do not depend on how Spark deals the
rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import literal_table
from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table

SIZE = 64
#: With more planes a squared distance could exceed 64 bits.
MOST_PLANES = 28


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The planes of vectors of 64 components from 0 to ``2 ** planes - 1``; plane b comes first in the shape."""
    bits = values[None] >> np.arange(planes)[:, None, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as planes, for every pair of places that the shapes bring together."""
    planes = len(left)
    total = 0
    for weight in range(2 * planes - 1):
        pairs = range(max(0, weight - planes + 1), min(planes, weight + 1))
        common = sum(np.bitwise_count(left[b] & right[weight - b]).astype(np.uint16) for b in pairs)
        total = total + (common.astype(np.int64) << weight)
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest one among equals, and the squared distance."""
    cross = dot_products(vectors[:, :, None], centroids[:, None, :])
    beyond = dot_products(centroids, centroids) - 2 * cross
    chosen = beyond.argmin(axis=1)
    return chosen, dot_products(vectors, vectors) + beyond[np.arange(len(chosen)), chosen]


def component_sums(vectors: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` groups: how many vectors it has, then the sum of each component."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    sums = np.zeros((count, 1 + SIZE), np.int64)
    sums[found, 0] = np.diff(np.append(starts, len(order)))
    for b, plane in enumerate(vectors):
        bits = np.unpackbits(plane[order].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums[found, 1:] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64) << b
    return sums


def _planes_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint64).reshape(len(column), -1).T


def _packer(scale: int, low: int, planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            words = bit_planes(np.floor(scale * numbers).astype(np.int64) - low, planes).T
            flat = pa.array(np.ascontiguousarray(words).view(np.int64).ravel())
            column = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * planes, flat)
            yield pa.RecordBatch.from_arrays([batch["id"], column], ["id", "planes"])

    return pack


def _summer(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = centroids.shape[1]
        sums = np.zeros((count, 1 + SIZE), np.int64)
        for batch in batches:
            if len(batch):
                vectors = _planes_of(batch["planes"])
                sums += component_sums(vectors, nearest(vectors, centroids)[0], count)
        entries = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(sums.ravel()[entries])], ["entry", "total"])

    return add_up


def _assigner(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chosen, distance = nearest(_planes_of(batch["planes"]), centroids)
                columns = [batch["id"], pa.array(chosen.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Lloyd's algorithm over ``vectors`` (``id``, ``vector``) in whole numbers.

    A component x counts as ``floor(scale * x)``.  The first centroids are the
    ``clusters`` vectors whose ids have the smallest hashes with ``seed``, all
    of them if there are fewer.  Each round moves a centroid to the rounded-down
    mean of its vectors; one without vectors stays.  Returns for each vector
    its ``id``, ``cluster``, squared ``distance``, the distances summed over the
    cluster (``cluster_inertia``) and over all (``inertia``), and
    ``centroid_sha256`` over the centroid's components.

    Vectors that are null, have not 64 components, or have a null, NaN or
    infinite one are left out.  Repeated rows count as often as they occur,
    null ids are never first centroids before others, and an empty table gives
    an empty result.  Components more than ``2 ** 28 / scale`` apart raise a
    ``ValueError``, as their distances do not fit 64 bits.

    The driver holds the centroids and their sums only.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is the largest number
    vectors = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    vectors = vectors.where((F.size("vector") == SIZE) & usable)
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (int(np.floor(scale * x)) for x in (low or 0.0, high or 0.0))
    planes = max(1, (high - low).bit_length())
    if planes > MOST_PLANES:
        raise ValueError(f"components from {low} to {high} are too far apart for exact distances")
    id_type = vectors.schema["id"].dataType.simpleString()
    packed = checkpointed(vectors.mapInArrow(_packer(scale, low, planes), f"id {id_type}, planes array<bigint>"))

    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(rank.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    centroids = np.array([r.planes for r in first], np.int64).reshape(-1, planes).view(np.uint64).T
    sums = component_sums(centroids, np.arange(len(first)), len(first))
    values = sums[:, 1:]
    for _ in range(rounds if first else 0):
        parts = packed.mapInArrow(_summer(centroids), "entry long, total long")
        sums = np.zeros(len(first) * (1 + SIZE), np.int64)
        for entry, total in parts.groupBy("entry").agg(F.sum("total")).collect():  # 65 for each centroid
            sums[entry] = total
        sums = sums.reshape(-1, 1 + SIZE)
        values = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), values)
        centroids = bit_planes(values, planes)

    assigned = checkpointed(packed.mapInArrow(_assigner(centroids), f"id {id_type}, cluster int, distance long"))
    digests = [hashlib.sha256(",".join(map(str, row + low)).encode()).hexdigest() for row in values]
    names = literal_table(
        spark, [{"cluster": i, "centroid_sha256": d} for i, d in enumerate(digests)], "cluster int, centroid_sha256 string"
    )
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia")).first().inertia
    per_cluster = per_cluster.join(names, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return assigned.join(F.broadcast(per_cluster), "cluster").select(  # one row per centroid
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every usable vector of the table ``embeddings``, around 40 centroids after five rounds."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return cluster_vectors(vectors).withColumnRenamed("id", "vec_id")
