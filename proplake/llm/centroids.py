"""Cluster vectors around centroids by exact search in integers.

Centroids are sorted by their mean component.  From the place of a vector's own
mean the search goes outward.  Two inequalities reject centroids unseen: over d
components, a squared distance is at least d times the squared difference of
the means plus d times that of the standard deviations.  Only the centroids
that pass are compared component by component.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.tables import kept

#: Larger integers would make squared distances that 64 bits can't hold.
LARGEST = 1 << 24


def spread(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The length of each row without its mean: its standard deviation times the root of its size."""
    d = rows.shape[1]
    return np.sqrt((d * np.einsum("ij,ij->i", rows, rows) - sums * sums) / d)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smallest of equally near ones, and the squared distance."""
    d, k = vectors.shape[1], len(centroids)
    sums, spreads = vectors.sum(1), spread(vectors, vectors.sum(1))
    centre_sums = centroids.sum(1)
    order = np.argsort(centre_sums, kind="stable")
    sorted_sums, sorted_spreads = centre_sums[order], spread(centroids, centre_sums)[order]
    best, found = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), k)
    above = np.searchsorted(sorted_sums, sums)
    below = above - 1
    rows = np.arange(len(vectors))
    while len(rows):
        up, down = above[rows], below[rows]
        gap_up = np.where(up < k, np.abs(sorted_sums[np.minimum(up, k - 1)] - sums[rows]), np.iinfo(np.int64).max)
        gap_down = np.where(down >= 0, np.abs(sorted_sums[np.maximum(down, 0)] - sums[rows]), np.iinfo(np.int64).max)
        upward, gap = gap_up < gap_down, np.minimum(gap_up, gap_down)
        # The sides' next means are the nearest left: if the nearer one is too far, so are all others.
        open_rows = (gap < np.iinfo(np.int64).max) & (gap.astype(float) ** 2 * (1 - 1e-12) <= d * best[rows].astype(float))
        rows, upward, gap = rows[open_rows], upward[open_rows], gap[open_rows]
        at = np.where(upward, above[rows], below[rows])
        above[rows] += upward
        below[rows] -= ~upward
        own, other = spreads[rows], sorted_spreads[at]
        least = gap.astype(float) ** 2 / d + (own - other) ** 2 - 1e-12 * (own**2 + other**2)
        near = least * (1 - 1e-12) <= best[rows]
        near_rows, number = rows[near], order[at[near]]
        apart = vectors[near_rows] - centroids[number]
        distance = np.einsum("ij,ij->i", apart, apart)
        closer = (distance < best[near_rows]) | ((distance == best[near_rows]) & (number < found[near_rows]))
        best[near_rows[closer]], found[near_rows[closer]] = distance[closer], number[closer]
    return found, best


def _integers(batch: pa.RecordBatch, size: int, scale: int) -> np.ndarray:
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
    whole = np.floor(scale * values).reshape(-1, size)
    if np.abs(whole).max(initial=0) > LARGEST:
        raise OverflowError(f"components beyond {LARGEST // scale} have no 64-bit distances at a scale of {scale}")
    return whole.astype(np.int64)


def _sums(centroids: np.ndarray, size: int, scale: int) -> Callable:
    """(cluster, n, sums): one row for each cluster of a task's vectors."""

    def run(batches):
        n, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            vectors = _integers(batch, size, scale)
            cluster, _ = nearest(vectors, centroids)
            n += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        own = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int32()), pa.array(n[own]), pa.array(sums[own].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    return run


def _assigned(centroids: np.ndarray, size: int, scale: int) -> Callable:
    def run(batches):
        for batch in batches:
            cluster, distance = nearest(_integers(batch, size, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for the vectors (vec_id, embedding).

    Each component becomes the integer floor(scale * x), so results are exact
    and the same however the rows are dealt out.  The first centroids are the
    `k` vectors whose ids, hashed with `seed`, come first.  Each round assigns
    all vectors and moves every centroid to its vectors' mean, rounded down;
    one without vectors stays.  Then all are assigned once more.  distance is
    the squared one; cluster_inertia and inertia are its sums over the cluster
    and over all vectors.

    Vectors that are null, have not `size` components, or have one that is null
    or not finite are left out, as are rows without vec_id.  Repeated rows all
    count.  Fewer than `k` vectors make fewer centroids, none an empty result.
    Components too large for exact 64-bit distances raise an OverflowError.
    Further columns are ignored.
    """
    spark = vectors.sparkSession
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(f"vec_id is not null and size(embedding) = {size} and {finite}")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(draw, "embedding").limit(k).toArrow()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first.num_rows:
        return spark.createDataFrame([], result)
    centroids = np.concatenate([_integers(batch, size, scale) for batch in first.to_batches()])
    for _ in range(rounds):
        parts = rows.mapInArrow(_sums(centroids, size, scale), "cluster int, n bigint, sums array<bigint>")
        moved = parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(size)))
        for cluster, n, *sums in moved.collect():  # k rows at most
            centroids[cluster] = np.array(sums, np.int64) // n

    assigned = kept(rows.mapInArrow(_assigned(centroids, size, scale), "vec_id bigint, cluster int, distance bigint"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    of_cluster = [(c, part, sum(inertia.values()), digest(c)) for c, part in inertia.items()]
    of_cluster = spark.createDataFrame(of_cluster, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters."""
    return clusters(spark.read.parquet(f"{tables}/embeddings.parquet"))
