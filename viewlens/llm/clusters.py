"""Centroid clustering of embeddings in whole numbers, with most centroids ruled out by a few rotated coordinates.

All vectors are turned to the axes on which they vary most. Each keeps its first coordinates there, and the length of
all the rest. For a vector and a centroid, the squared distance of the first coordinates plus the squared difference of
the lengths is never above their squared distance. Only centroids whose bound is below the distance to the most
promising one are compared in full, in whole numbers, so that results do not depend on the order of sums.

Centroids and sums over clusters are small and bounded by the number of clusters; vectors never leave their tasks.

Defined results: vectors of another size, or with a missing or non-finite component, are left out; components beyond
2**27 after scaling count as 2**27; repeated rows count each; rows without vec_id are clustered but never start a cluster
while others can; with fewer vectors than clusters there are fewer clusters; a sum that needs more than 64 bits is NULL;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.tables import read, store

SCALE = 256
MOST = 1 << 27
LEAD = 16
ROWS = 2048


def whole(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` numbers as rows of whole numbers: each times ``SCALE``, rounded down."""
    numbers = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.clip(np.floor(SCALE * numbers), -MOST, MOST).astype(np.int64)


def _usable(vectors: DataFrame, size: int) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.where((F.size("embedding") == size) & finite).select(F.col("vec_id").cast("bigint"), "embedding")


def _totals(rows: DataFrame, kind: str) -> dict[tuple[int, int], float]:
    """Sums of what the tasks found under each of a bounded number of places."""
    return {(r.a, r.b): r.total for r in rows.groupBy("a", "b").agg(F.sum("total").cast(kind).alias("total")).collect()}


def _matrix(totals: dict, shape: tuple[int, int], kind: type) -> np.ndarray:
    found = np.zeros(shape, kind)
    for place, total in totals.items():
        found[place] = total
    return found


def _summed(sums: np.ndarray) -> pa.RecordBatch:
    a, b = np.nonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(sums[a, b])], ["a", "b", "total"])


def main_axes(vectors: DataFrame, size: int, lead: int = LEAD) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors, and as columns the ``lead`` axes on which they vary most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size + 1))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = whole(batch.column(0)[first : first + ROWS], size).astype(float)
                rows = np.column_stack([rows, np.ones(len(rows))])
                sums += rows.T @ rows
        yield _summed(sums)

    sums = _matrix(_totals(vectors.select("embedding").mapInArrow(run, "a int, b int, total double"), "double"), (size + 1,) * 2, float)
    n = max(1.0, sums[size, size])
    mean = sums[size, :size] / n
    return mean, np.linalg.eigh(sums[:size, :size] / n - np.outer(mean, mean))[1][:, ::-1][:, :lead]


def rotated(rows: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The coordinates of ``rows`` on the axes, and the length of what the axes leave out."""
    centred = rows - mean
    lead = centred @ axes
    return np.column_stack([lead, np.linalg.norm(centred - lead @ axes.T, axis=1)])


def nearest(rows: np.ndarray, turned: np.ndarray, centroids: np.ndarray, turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the first of equally near ones) and the squared distance to it."""
    lengths = (turned**2).sum(axis=1)[:, None] + (turned_centroids**2).sum(axis=1)
    bounds = lengths - 2 * turned @ turned_centroids.T
    guess = bounds.argmin(axis=1)
    best = ((rows - centroids[guess]) ** 2).sum(axis=1)
    # The bounds are rounded; the margin is far above what rounding can add to them.
    near, which = np.nonzero(bounds - 1e-10 * lengths - 1e-6 <= best[:, None])
    distances = ((rows[near] - centroids[which]) ** 2).sum(axis=1)
    starts = np.searchsorted(near, np.arange(len(rows)))
    least = np.minimum.reduceat(distances, starts) if len(rows) else distances
    first = np.flatnonzero(distances == least[near])
    return which[first[np.searchsorted(near[first], np.arange(len(rows)))]], least


def _stored(vectors: DataFrame, size: int, mean: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Every vector in whole numbers (``values``) and in rotated coordinates with the length of the rest (``turned``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                rows = whole(part.column(1), size)
                lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.array(x[:0, 0]).type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists(rows.astype(np.int32)), lists(rotated(rows, mean, axes))], ["vec_id", "values", "turned"]
                )

    return vectors.mapInArrow(run, "vec_id bigint, values array<int>, turned array<double>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    turned_centroids = rotated(centroids, mean, axes)
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            part = batch.slice(first, ROWS)
            rows = part.column(1).flatten().to_numpy().reshape(len(part), -1).astype(np.int64)
            turned = part.column(2).flatten().to_numpy().reshape(len(part), -1)
            yield part.column(0), rows, *nearest(rows, turned, centroids, turned_centroids)


def _moved(rows: DataFrame, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down. Those without vectors stay."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)
        for _, found, clusters, _ in _assigned(batches, centroids, mean, axes):
            order = np.argsort(clusters, kind="stable")
            present, starts = np.unique(clusters[order], return_index=True)
            sums[present, :size] += np.add.reduceat(found[order], starts)
            sums[:, size] += np.bincount(clusters, minlength=k)
        yield _summed(sums)

    totals = _matrix(_totals(rows.mapInArrow(run, "a int, b int, total bigint"), "decimal(38,0)"), (k, size + 1), object)
    return np.array([[int(x) // int(t[size]) for x in t[:size]] if t[size] else c for t, c in zip(totals, centroids)], np.int64)


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's ``vec_id``, nearest ``cluster`` and squared ``distance``, and the centroids.

    The vectors with the smallest hashes of ``seed`` and vec_id are the first centroids.
    """
    vectors = _usable(vectors, size)
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(code.asc_nulls_last(), "embedding").limit(k).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, size), np.int64)
    centroids = whole(pa.array([r.embedding for r in first], pa.list_(pa.float64())), size)
    mean, axes = main_axes(vectors, size)
    rows = store(_stored(vectors, size, mean, axes), "rotated-vectors")
    for _ in range(rounds):
        centroids = _moved(rows, centroids, mean, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, clusters, distances in _assigned(batches, centroids, mean, axes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(clusters.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])

    return store(rows.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clustered-vectors"), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and squared distance, the sums of these over its cluster and over all, and a digest of its
    centroid."""
    rows, centroids = clustered(read(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    sums = sums.select("cluster", F.col("total").try_cast("bigint").alias("cluster_inertia"))
    everything = rows.agg(F.sum(F.col("distance").cast("decimal(38,0)")).try_cast("bigint")).scalar()
    # One row for each cluster.
    known = F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sums, "cluster"))
    return rows.join(known, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", everything.alias("inertia"), "centroid_sha256"
    )
