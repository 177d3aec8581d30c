"""Cluster vectors around centroids, in exact integers.

Vectors are rotated to their principal axes.  The leading coordinates and the
norm of all others give a lower bound for the distance to a centroid: the
squared distance of the leading coordinates plus the squared difference of the
norms.  Only centroids whose bound doesn't exceed the best distance found are
compared in full, in integers, so the rotation never changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import store
from absentia.sources.tables import read_table

#: Coordinates kept of a rotated vector; the norm stands for the others.
LEADING = 8
#: Scaled components lie below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share of the squared norms by which rounding may raise a bound.
ROUNDING = 1e-9


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _sums(df: DataFrame, key: str, columns: str, size: int) -> list:
    """The rows of ``df`` with equal ``key`` added up position by position."""
    return df.groupBy(key).agg(*(F.sum(F.col(columns)[i]).alias(f"s{i}") for i in range(size))).collect()


def principal_axes(whole: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and axes (columns, greatest spread first) of all vectors in ``whole(values)``.

    Each task adds up its vectors' products first, so ``size + 1`` short rows a task are moved.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([_matrix(batch.column("values"), np.float64), np.ones(batch.num_rows)])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), _lists(total)], ["line", "products"])

    total = np.zeros((size + 1, size + 1))
    for row in _sums(whole.select("values").mapInArrow(moments, "line long, products array<double>"),
                     "line", "products", size + 1):
        total[row[0]] = row[1:]
    n = max(total[size, size], 1)
    mean = total[size, :size] / n
    return mean, np.linalg.eigh(total[:size, :size] / n - np.outer(mean, mean))[1][:, ::-1]


def nearest(values: np.ndarray, near: np.ndarray, centroids: np.ndarray, near_centroids: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``values`` its nearest centroid, the first of equal ones, and the squared distance.

    ``near`` and ``near_centroids`` hold the leading rotated coordinates and, last, the norm of the rest.
    """
    low = ((near[:, None] - near_centroids) ** 2).sum(2)
    low -= ROUNDING * (1 + (near ** 2).sum(1)[:, None] + (near_centroids ** 2).sum(1))
    exact = np.full(low.shape, np.iinfo(np.int64).max)

    def verify(rows: np.ndarray, columns: np.ndarray) -> None:
        exact[rows, columns] = ((values[rows] - centroids[columns]) ** 2).sum(1)

    rows = np.arange(len(values))
    first = low.argmin(1)
    verify(rows, first)
    low[rows, first] = np.inf
    verify(*np.nonzero(low <= exact[rows, first][:, None]))
    best = exact.argmin(1)
    return best, exact[rows, best]


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    seed: str = "1") -> DataFrame:
    """Assign each usable row of ``vectors(vec_id, embedding)`` to one of ``clusters`` centroids.

    Components are multiplied by ``scale`` and rounded down.  The vectors whose ids have the smallest hashes are
    the first centroids.  Each round assigns all vectors and moves every centroid to the rounded-down mean of its
    own; a centroid without vectors stays.  Returns ``vec_id, cluster, distance`` (squared), the distances summed
    over the cluster and over all, and a hash of the centroid.

    Left out are vectors that are null, of another length than ``size``, or hold a null, non-finite or, scaled,
    very large component (``LARGEST``).  Repeated ids and vectors count each; with fewer vectors than ``clusters``
    there are fewer centroids, and an empty table gives no rows.  Other columns are ignored.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    usable = vectors.select("vec_id", "embedding").where(F.size("embedding") == size).where(fits)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = np.floor(scale * _matrix(batch.column("embedding"), np.float64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _lists(whole)], ["vec_id", "values"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    whole = usable.mapInArrow(scaled, f"vec_id {id_type}, values array<int>")
    mean, axes = principal_axes(whole, size)

    def rotated(values: np.ndarray) -> np.ndarray:
        turned = (values - mean) @ axes
        return np.column_stack([turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _lists(rotated(_matrix(batch.column("values"), np.float64)))
                yield pa.RecordBatch.from_arrays([*batch.columns, near], ["vec_id", "values", "near"])

    placed = store(whole.mapInArrow(shorten, f"vec_id {id_type}, values array<int>, near array<double>"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r[0] for r in placed.orderBy(order, "values").limit(clusters).select("values").collect()],
                         np.int64).reshape(-1, size)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("values"), np.int64)
                yield batch, values, *nearest(values, _matrix(batch.column("near"), np.float64), centroids,
                                              rotated(centroids))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 1), np.int64)
        for _, values, cluster, _ in assigned(batches):
            np.add.at(total, cluster, np.column_stack([values, np.ones(len(values), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), _lists(total)], ["cluster", "total"])

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in assigned(batches):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)),
                                              pa.array(distance)], ["vec_id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for cluster, *total, n in _sums(placed.mapInArrow(totals, "cluster long, total array<long>"),
                                        "cluster", "total", size + 1):
            if n:
                moved[cluster] = [t // n for t in total]
        centroids = moved
    found = store(placed.mapInArrow(labels, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # At most one row a centroid, so the broadcast is small whatever the number of vectors.
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = found.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), h) for i, h in hashes],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all stored embeddings."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
