"""Segmentation steps against their reference SQL, plus checks that SQL cannot state."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from viewlens.operators import segments
from viewlens.plans import reference_sql, segmentation
from viewlens.sources import load

QUERIES = {
    "scale_min_max": segmentation.scale_min_max,
    "index_categories": segmentation.index_categories,
    "one_hot": segmentation.one_hot,
    "household_features": segmentation.household_features,
    "assign_clusters": segmentation.assign_clusters,
    "centroid_distance": segmentation.centroid_distance,
    "cluster_sizes": segmentation.cluster_sizes,
    "systematic_subsets": segmentation.systematic_subsets,
    "station_share": segmentation.station_share,
    "station_lift": segmentation.station_lift,
    "top_stations": segmentation.top_stations,
    "segment_profiles": segmentation.segment_profiles,
}


def test_pca_matches_numpy_eigenvectors(spark, small_dir):
    features = segmentation.household_features(spark, small_dir)
    rows = features.orderBy("household_id").collect()
    x = np.array([r.features for r in rows])
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    top = segments.orient_components(vectors[:, np.argsort(values)[::-1][:2]])
    got = segments.project_pca(features).orderBy("household_id").collect()
    np.testing.assert_allclose(np.array([[r.pc1, r.pc2] for r in got]), x @ top, atol=1e-6)


def test_projection_density_counts_every_point_and_caps_the_maximum(spark):
    points = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (0.5, 5.0), (1.0, 5.0)], "pc1 double, pc2 double")
    cells = {(r.x_bin, r.y_bin): r.households for r in segments.projection_density(points, bins=20).collect()}
    assert cells == {(1, 1): 1, (11, 1): 1, (20, 1): 2}


def test_fitted_clusters_recover_separated_blobs(spark):
    rng = np.random.default_rng(7)
    centres = [np.zeros(3), np.full(3, 10.0), np.array([10.0, 0.0, -10.0])]
    rows = [(i, [float(v) for v in centres[i % 3] + rng.normal(0, 0.1, 3)]) for i in range(300)]
    features = spark.createDataFrame(rows, "household_id bigint, features array<double>")
    fitted = segments.fit_clusters(features, k=3, seed=3)
    assigned = segments.assign_clusters(features, fitted).collect()
    by_blob = {}
    for r in assigned:
        by_blob.setdefault(r.household_id % 3, set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_blob.values())
    assert len({next(iter(v)) for v in by_blob.values()}) == 3


def test_nearest_centre_distance(spark):
    features = spark.createDataFrame([(1, [3.0, 4.0])], "household_id bigint, features array<double>")
    row = segments.assign_clusters(features, [[0.0, 0.0], [30.0, 40.0]]).collect()[0]
    assert row.cluster == 0 and row.distance_from_centroid == pytest.approx(5.0)


def test_rank_within_groups_numbers_copies_and_large_groups(spark):
    rows = [(0, float(i % 50), i) for i in range(51)] + [(1, 1.0, 7), (1, 1.0, 7), (1, 0.5, 9)]
    df = spark.createDataFrame(rows, "cluster int, distance_from_centroid float, household_id bigint")
    ranked = segments.rank_within_groups(
        df, "cluster", ["distance_from_centroid", "household_id"], name="rank_in_cluster", partitions=5
    ).collect()
    by_cluster = {}
    for r in ranked:
        by_cluster.setdefault(r.cluster, []).append((r.rank_in_cluster, r.distance_from_centroid, r.household_id))
    assert sorted(p for p, _, _ in by_cluster[0]) == list(range(1, 52))
    expected = sorted((d, h) for _, d, h in by_cluster[0])
    assert [(d, h) for _, d, h in sorted(by_cluster[0])] == expected
    assert sorted(by_cluster[1]) == [(1, 0.5, 9), (2, 1.0, 7), (3, 1.0, 7)]
    subsets = segments.systematic_subsets(df).groupBy("cluster", "subset_type").count().collect()
    counts = {(r.cluster, r.subset_type): r["count"] for r in subsets}
    assert counts == {(0, "Full"): 51, (0, "3rds"): 17, (0, "17ths"): 3, (1, "Full"): 3, (1, "3rds"): 1}


def test_copies_of_a_row_are_numbered_across_partitions(spark, tmp_path):
    spark.range(3000).select(F.lit(0).alias("k"), F.lit(1.5).alias("d")).write.parquet(str(tmp_path / "rows"))
    ranked = segments.rank_within_groups(spark.read.parquet(str(tmp_path / "rows")), "k", ["d"], "p", partitions=4)
    assert sorted(r.p for r in ranked.collect()) == list(range(1, 3001))


def test_without_complete_profiles_there_are_no_rows(spark, small_dir, tmp_path):
    incomplete = load(spark, small_dir, "profiles").where(F.col("net_worth").isNull())
    incomplete.write.parquet(str(tmp_path / "profiles.parquet"))
    for job in (
        segmentation.household_features, segmentation.one_hot, segmentation.project_pca,
        segmentation.projection_density, segmentation.fit_clusters, segmentation.centroid_distance,
        segmentation.cluster_sizes, segmentation.systematic_subsets, segmentation.fitted_segment_profiles,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_weekly_lift_on_hand_worked_rows(spark):
    subsets = spark.createDataFrame([(1, 0, "Full")], "household_id bigint, cluster int, subset_type string")
    events = spark.createDataFrame(
        [
            (1, "20260105", 10), (1, "20260111", 20), (2, "20260107", 10), (2, "20260107", 10),  # Monday to Sunday
            (1, "20260112", 10),  # the next Monday
            (1, "2026011", 10), (1, "20260231", 30),  # no dates
        ],
        "household_id bigint, event_date string, station_num int",
    )
    got = sorted(
        (str(r.week_start), r.station_num, r.subset_rating, r.general_rating, r.diff_rank)
        for r in segments.weekly_station_lift(subsets, events).collect()
    )
    assert got == [
        ("2026-01-05", 10, 50.0, 75.0, -25.0), ("2026-01-05", 20, 50.0, 25.0, 25.0), ("2026-01-12", 10, 100.0, 100.0, 0.0)
    ]


def test_fitted_segments_are_described_over_all_complete_profiles(spark, small_dir):
    rows = segmentation.fitted_segment_profiles(spark, small_dir).collect()
    complete = load(spark, small_dir, "profiles").dropna()
    assert sum(r.households for r in rows) == complete.count()
    mean = sum(r.households * r.net_worth for r in rows) / complete.count()
    assert mean == pytest.approx(complete.agg(F.avg("net_worth")).first()[0])


def test_segmentation_job_writes_its_tables_and_ranks_at_most_seven(spark, small_dir, tmp_path):
    out = str(tmp_path / "segmentation")
    top = segmentation.run(spark, small_dir, out).collect()
    for name in ("features", "centres", "assignments", "subsets", "top_stations"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    centres = spark.read.parquet(f"{out}/centres").collect()
    width = len(spark.read.parquet(f"{out}/features").first().features)
    assert sorted(r.cluster for r in centres) == list(range(6)) and all(len(r.centre) == width for r in centres)
    per_subset = {}
    for r in top:
        per_subset.setdefault((r.cluster, r.subset_type), []).append(r.rank)
    assert per_subset and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 7 for v in per_subset.values())


def _plain_silhouette(points, labels):
    apart = lambda p, q: sum((x - y) ** 2 for x, y in zip(p, q, strict=True))
    scores = []
    for i, (p, own) in enumerate(zip(points, labels, strict=True)):
        mean = {}
        for label in set(labels):
            others = [apart(p, q) for j, (q, l) in enumerate(zip(points, labels, strict=True)) if l == label and j != i]
            mean[label] = sum(others) / len(others) if others else None
        a, b = mean.pop(own), min(mean.values(), default=None)
        scores.append(0 if a is None or b is None or abs(a - b) < 1e-9 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    points = [[rng.gauss(5 * (i % 3), 1), rng.gauss(0, 1)] for i in range(60)] + [[0.1, 0.2]] * 4 + [[90.0, 90.0]]
    features = spark.createDataFrame(list(enumerate(points)), "household_id bigint, features array<double>")
    for centres in ([[0.0, 0.0], [5.0, 0.0], [10.0, 0.0], [90.0, 91.0]], [[0.0, 0.0], [500.0, 0.0]]):
        apart = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c, strict=True))
        nearest = [min((apart(p, c), i) for i, c in enumerate(centres)) for p in points]
        cost, score = segments.separation(features, centres)
        assert cost == pytest.approx(sum(d for d, _ in nearest))
        assert score == pytest.approx(_plain_silhouette(points, [i for _, i in nearest]))


def test_the_number_of_clear_groups_is_chosen(spark):
    rng = random.Random(8)
    points = [[rng.gauss(20 * (i % 4), 0.5), rng.gauss(20 * (i % 2), 0.5)] for i in range(200)]
    features = spark.createDataFrame(list(enumerate(points)), "household_id bigint, features array<double>")
    rows = segments.choose_segment_count(features, range(2, 7)).collect()
    assert [r.k for r in rows if r.chosen] == [4] and [len(r.centres) for r in rows] == [2, 3, 4, 5, 6]
    # The least cost of four groups is that of their own means.
    groups = [[p for i, p in enumerate(points) if i % 4 == g] for g in range(4)]
    means = [[sum(c) / len(g) for c in zip(*g, strict=True)] for g in groups]
    least = sum((x - m) ** 2 for g, mean in zip(groups, means, strict=True) for p in g for x, m in zip(p, mean, strict=True))
    assert rows[2].cost <= 1.25 * least


def test_identical_profiles_have_no_separation(spark):
    features = spark.createDataFrame([(i, [0.1, 0.7, 1.0]) for i in range(9)], "household_id bigint, features array<double>")
    rows = segments.choose_segment_count(features, range(2, 4)).collect()
    assert [(r.silhouette, r.chosen) for r in rows] == [(0.0, True), (0.0, False)]
    assert segments.choose_segment_count(features.where("false")).collect() == []


def test_several_fits_are_measured_together(spark):
    rng = random.Random(8)
    rows = [(i, [rng.random() + 5 * (i % 3), rng.random()]) for i in range(60)]
    features = spark.createDataFrame(rows, "household_id int, features array<double>")
    fits = [[[0.5, 0.5], [8.0, 0.5]], [[0.5, 0.5], [5.5, 0.5], [10.5, 0.5]], [[0.0, 0.0]]]
    together = segments.separations(features, fits)
    assert together == [pytest.approx(segments.separation(features, centres)) for centres in fits]
    assert together[1][1] > together[0][1] > together[2][1] == 0
