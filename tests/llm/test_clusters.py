"""Clusters of vectors against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from viewlens.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, k, rounds, size, seed=2):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize(("n", "k", "size", "spread"), [(300, 7, 20, 0.3), (200, 5, 3, 0.004), (4, 9, 20, 1.0), (150, 6, 20, 3000.0), (1, 3, 20, 1.0)])
def test_equals_plain_rounds(spark, n, k, size, spread):
    rng = random.Random(n)
    centres = [[rng.gauss(0, spread) for _ in range(size)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, spread / 3) for x in rng.choice(centres)], "x") for i in range(n)]
    rows += [(n + 1, [1.0] * (size - 1), "x"), (n + 2, None, None), (n + 3, [None] + [1.0] * (size - 1), "x"),
             (n + 4, [float("nan")] * size, "x"), (n + 5, [float("-inf")] * size, "x"), (n + 6, [], "x"), rows[0]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found, centroids = clusters.clustered(vectors, k, 3, size)
    want, want_centroids = plain(rows, k, 3, size)
    assert centroids.tolist() == want_centroids
    assert sorted(map(tuple, found.collect())) == want


def test_equal_vectors_and_huge_numbers(spark):
    rows = [(i, [3e38, -3e38, 0.0], "x") for i in range(20)] + [(None, [0.1, 0.2, 0.3], "x")]
    found, centroids = clusters.clustered(spark.createDataFrame(rows, SCHEMA), 4, 2, 3)
    by_id = {r.vec_id: r for r in found.collect()}
    assert len(by_id) == 21
    # The first of four equal centroids takes all in the first round, moves off, and leaves its copies to the second.
    assert {(by_id[i].cluster, by_id[i].distance) for i in range(20)} == {(1, 0)} and by_id[None].cluster == 0


def test_no_rows(spark):
    found, centroids = clusters.clustered(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] and len(centroids) == 0


def test_report_adds_up(spark, small_dir):
    rows = clusters.cluster_report(spark, small_dir).collect()
    sums = {}
    for r in rows:
        sums[r.cluster] = sums.get(r.cluster, 0) + r.distance
    assert rows and all(r.cluster_inertia == sums[r.cluster] and r.inertia == sum(sums.values()) for r in rows)
    assert len({r.centroid_sha256 for r in rows}) == len(sums)
    given = [(r.vec_id, r.embedding, None) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == plain(given, 40, 5, 64)[0]
