"""Clusters of vectors around centroids, exact in whole numbers.

A vector finds its nearest centroid in a tournament. Two centroids are told apart by the
plane halfway between them: the sign of one dot product with the plane's normal, less its
threshold, says which one is nearer. Normals and thresholds of all pairs are computed once
a round, ``k - 1`` such tests leave one centroid, and only its distance is computed. Zero
means equally near and favours the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsindex.llm.vectors import unpacked, whole_vectors
from newsindex.session import cut_lineage


class Bisectors:
    """The planes between centroids; distances must fit 64 bits."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        square = (centroids * centroids).sum(axis=1)
        self.thresholds = square[None] - square[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def _sums(centroids: np.ndarray):
    """Sum of each component over a cluster's vectors; their number stands after the last one."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, total = Bisectors(centroids), np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            vectors = unpacked(batch.column("vector"), dimensions)
            np.add.at(total, planes.nearest(vectors), np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        cluster, position = np.divmod(np.arange(total.size), dimensions + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(position), pa.array(total.ravel())],
                                         ["cluster", "position", "total"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            vectors = unpacked(batch.column("vector"), centroids.shape[1])
            best = planes.nearest(vectors)
            off = vectors - centroids[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(best, pa.int32()), pa.array((off * off).sum(axis=1))],
                ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, column: str = "embedding", dimensions: int = 64, k: int = 8,
                    rounds: int = 10, seed: int = 3, scale: int = 1024) -> DataFrame:
    """Cluster of every vector.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.
    Components count as ``floor(scale * x)``, and distances are squared. The ``k`` vectors
    with the smallest SHA-256 of ``seed:vec_id`` are the first centroids. In each round a
    centroid becomes the floored mean of the vectors nearest to it; one without vectors stays.
    ``centroid_sha256`` is the digest of the final centroid's components, joined by commas.

    Vectors of other than ``dimensions`` components are left out, and so are those with a
    component that is null, not finite, or so large that distances exceed 64 bits (beyond
    131,071 at the default size and scale). Repeated rows count each. Rows without ``vec_id``
    are first centroids only if there are too few others. With fewer than ``k`` vectors each is
    a centroid, and without any the result is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    limit = int((1 << 30) / dimensions ** 0.5) - 1
    kept = cut_lineage(whole_vectors(vectors.select(F.col("vec_id").cast("long"), F.col(column).alias("vector")),
                                     "vector", dimensions, scale, limit))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "vector").limit(k).toArrow()
    centroids = unpacked(first.column("vector").combine_chunks(), dimensions)
    for _ in range(rounds if len(centroids) else 0):
        # One number for each centroid and component, whatever the number of vectors.
        sums = kept.mapInArrow(_sums(centroids), "cluster long, position long, total long").groupBy(
            "cluster", "position").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        total[sums.column("cluster").to_numpy(), sums.column("position").to_numpy()] = sums.column("total").to_numpy()
        used = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[used] = total[used, :-1] // total[used, -1:]
    assigned = cut_lineage(kept.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), sha256(",".join(map(str, x)).encode()).hexdigest())
         for c, x in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark, tables_root: str) -> DataFrame:
    """Cluster of every embedding."""
    return cluster_vectors(spark.read.parquet(f"{tables_root}/embeddings.parquet"))
