"""Centroid clustering of vectors by a tournament between the centroids.

Vectors become integers, so that every distance is exact. For two centroids,
the sign of a linear test tells which one is nearer to a vector: its normal and
threshold are computed once for each pair. A vector's first centroid meets each
other one in turn and the nearer one stays, so k - 1 tests find the nearest of
k; a test of zero is a tie, which the smaller number wins. Only the winner's
distance is computed.

Vectors stay where they are read. What moves are component sums: one row for
each cluster and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

#: Components up to this size keep all sums and distances of 64 of them within 64 bits.
_LARGEST = 2**26


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds of all pairs: a vector x is nearer to j than to i if normals[i, j] @ x > thresholds[i, j]."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None]


def nearest(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each vector, the smaller one in a tie."""
    winner = np.zeros(len(vectors), np.int64)
    for other in range(1, len(normals)):
        side = np.einsum("nd,nd->n", vectors, normals[winner, other]) - thresholds[winner, other]
        winner[side > 0] = other
    return winner


def _integers(batch: pa.RecordBatch, dimensions: int, scale: int) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(scale * values).reshape(-1, dimensions)
    if len(scaled) and np.abs(scaled).max() > _LARGEST:
        raise ValueError(f"a component times {scale} exceeds {_LARGEST}; scale the vectors down first")
    return scaled.astype(np.int64)


def _component_sums(kept: DataFrame, centroids: np.ndarray, scale: int) -> dict[tuple[int, int], tuple[int, int]]:
    """For each cluster and component: number of vectors, and the component's sum. At most k times the dimensions."""
    pairs, (k, dimensions) = bisectors(centroids), centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors = _integers(batch, dimensions, scale)
            cluster = nearest(vectors, *pairs)
            np.add.at(sums, cluster, vectors)
            sizes += np.bincount(cluster, minlength=k)
        found = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes[found]), pa.array(sums[found].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = kept.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("component", "part")).groupBy("cluster", "component")
    rows = totals.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return {(r["cluster"], r["component"]): (r["n"], int(r["total"])) for r in rows}


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Cluster vectors around k centroids: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    A component x becomes the integer floor(scale * x). The centroids start as
    the vectors whose ids have the smallest hashes; each round assigns all
    vectors and moves each centroid to the floor of its vectors' mean, or leaves
    it if it has none. `distance` is squared; the inertias are its sums over
    the cluster and over all.

    Vectors that are null, have another number of components, or hold a null
    or non-finite one are left out. With fewer than k vectors, each is a
    centroid; without any, the result has no rows. Repeated rows and rows
    without an id count like others. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.where(F.size("embedding") == dimensions).where(finite).select("vec_id", F.col("embedding").alias("vector"))
    first = kept.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.floor(scale * np.array([r["vector"] for r in first], np.float64)).astype(np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        sums = _component_sums(kept, centroids, scale)
        for (cluster, component), (n, total) in sums.items():
            centroids[cluster, component] = total // n
    pairs = bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _integers(batch, dimensions, scale)
            cluster = nearest(vectors, *pairs)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    assigned = stored(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # k rows at most
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(i, inertia[i], sum(inertia.values()), d) for i, d in enumerate(digests) if i in inertia]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
