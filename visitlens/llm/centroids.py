"""Clusters of vectors around centroids, in exact integer arithmetic.

Every vector is assigned to its nearest centroid by the threshold algorithm. Each
dimension has a list of the centroids sorted by their value there. From the vector's own
value all lists are walked outward together, nearest values first, and the exact distance
of every centroid met on the way is computed once. A centroid not met in any list is at
least as far away as the frontier: the sum of the squared gaps that the lists have reached.
The walk ends when that sum exceeds the best exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import stored

#: Components are limited to this size, so that squared distances fit 64 bits.
_LARGEST = 1 << 26
_ROWS_AT_ONCE = 8192


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one in a tie, and the squared distance."""
    count, dims = len(centroids), centroids.shape[1]
    order = np.argsort(centroids, axis=0, kind="stable")
    walls = np.full((1, dims), 4 * _LARGEST)
    values = np.concatenate([-walls, np.take_along_axis(centroids, order, axis=0), walls])
    order = np.concatenate([order[:1], order, order[-1:]])
    dim = np.arange(dims)
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    active = np.arange(len(vectors))
    met = np.zeros((len(vectors), count), bool)
    above = np.stack([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in dim], axis=1) + 1
    below = above - 1
    for _ in range(count):
        own = vectors[active]
        down, up = own - values[below, dim], values[above, dim] - own
        lower = down <= up
        gap = np.where(lower, down, up)
        fresh = np.zeros((len(active), count), bool)
        fresh[np.arange(len(active))[:, None], order[np.where(lower, below, above), dim]] = True
        fresh &= ~met[active]
        met[active] |= fresh
        for number in np.flatnonzero(fresh.any(axis=0)):
            rows = np.flatnonzero(fresh[:, number])
            exact = np.square(own[rows] - centroids[number]).sum(axis=1)
            at = active[rows]
            better = (exact < distance[at]) | (exact == distance[at]) & (number < cluster[at])
            cluster[at[better]], distance[at[better]] = number, exact[better]
        going = np.square(gap).sum(axis=1) <= distance[active]
        active, below, above = active[going], (below - lower)[going], (above + ~lower)[going]
        if not len(active):
            break
    return cluster, distance


def _vectors(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that are whole vectors, and their components as integers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dims)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(scale * values[finite]), -_LARGEST, _LARGEST).astype(np.int64)


def _starts(vectors: DataFrame, id_col: str, vector_col: str, clusters: int, dims: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order."""
    value = F.col(vector_col)
    whole = (F.size(value) == dims) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first = vectors.where(whole).select(digest.alias("digest"), value.alias("vector")).orderBy("digest", "vector").limit(clusters)
    column = first.select("vector").toArrow().column(0).combine_chunks()
    return _vectors(column, dims, scale)[1]


def _means(vectors: DataFrame, vector_col: str, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Floor of the mean of the vectors nearest to each centroid; centroids without any stay."""
    dims = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dims + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                _, own = _vectors(batch.column(0).slice(at, _ROWS_AT_ONCE), dims, scale)
                np.add.at(sums, nearest(own, centroids)[0], np.column_stack([own, np.ones(len(own), np.int64)]))
        cluster, dim = np.indices(sums.shape).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(dim.ravel()), pa.array(sums.ravel())], ["cluster", "dim", "total"])

    sums = vectors.select(vector_col).mapInArrow(add, "cluster int, dim int, total long")
    total = {(r.cluster, r.dim): int(r.total) for r in sums.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    means = centroids.copy()
    for cluster in range(len(centroids)):
        if count := total.get((cluster, dims), 0):
            means[cluster] = [total[cluster, dim] // count for dim in range(dims)]
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of moving the centroids to their means.

    Components are multiplied by ``scale`` and rounded down; those beyond 2**26 count as
    2**26. Returns the id, cluster, distance (squared), cluster_inertia and inertia (sums
    of distance over the cluster and over all) and centroid, an array of integers. Rows
    whose vector is null, of another length, or holds nulls or values that are not finite
    give no row; repeated rows and ids count each. With fewer vectors than ``clusters``
    each starts a cluster; without any the result is empty. Other columns are left out.
    """
    centroids = _starts(vectors, id_col, vector_col, clusters, dims, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(vectors, vector_col, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch) if len(centroids) else 0, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                rows, own = _vectors(part.column(1), dims, scale)
                cluster, distance = nearest(own, centroids)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    found = stored(rows.mapInArrow(assign, f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"))
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    most = np.iinfo(np.int64).max
    table = [(number, min(inertia.get(number, 0), most), min(sum(inertia.values()), most), centroid.tolist()) for number, centroid in enumerate(centroids)]
    about = vectors.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
