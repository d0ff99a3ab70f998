"""Properties that hold whatever the data: repeats, partitioning and the shape of the outputs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import normalized
from viewlens.operators import audience, markets, rules, segments
from viewlens.plans import segmentation
from viewlens.sources import load


def _tables(spark, folder):
    return {n: load(spark, folder, n) for n in ("airings", "viewing", "devices", "households")}


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


@pytest.mark.parametrize(
    "build",
    [
        lambda t: audience.top_genres(t["viewing"], t["devices"], t["households"], t["airings"]),
        lambda t: audience.top_markets(t["devices"], t["households"]),
        lambda t: audience.top_family_programs(t["viewing"], t["devices"], t["households"], t["airings"]),
        lambda t: markets.genre_popularity(t["viewing"], t["devices"], t["airings"]),
        lambda t: rules.suspicious_titles(rules.score_airings(t["airings"], t["viewing"], t["devices"], t["households"])),
    ],
    ids=["top_genres", "top_markets", "top_family_programs", "genre_popularity", "suspicious_titles"],
)
def test_repeated_rows_and_partitioning_change_nothing(spark, odd_dir, build):
    tables = _tables(spark, odd_dir)
    doubled = {n: df.unionByName(df).repartition(7) for n, df in tables.items()}
    _same(build(tables), build(doubled))


def test_allocated_genre_lists_are_disjoint_and_at_most_the_quota(spark, medium_dir):
    t = _tables(spark, medium_dir)
    wealth = markets.market_wealth(t["devices"], t["households"])
    popularity = markets.genre_popularity(t["viewing"], t["devices"], t["airings"], markets=wealth)
    lists = [r.genres for r in markets.allocate_genres(wealth, popularity).collect()]
    taken = Counter(g for genres in lists for g in genres)
    assert lists and all(len(g) <= 11 for g in lists)
    assert all(n == 1 for n in taken.values())


def test_station_shares_sum_to_one_hundred(spark, medium_dir):
    events = segments.complete_events(load(spark, medium_dir, "station_views"))
    total = segments.station_share(events).agg(F.sum("share")).collect()[0][0]
    assert total == pytest.approx(100.0)


def test_subset_sizes_follow_the_steps(spark, medium_dir):
    assigned = segmentation.given_assignments(spark, medium_dir)
    sizes = {r.cluster: r.households for r in segments.cluster_sizes(assigned).collect()}
    subsets = segments.systematic_subsets(assigned).groupBy("cluster", "subset_type").count().collect()
    counts = {(r.cluster, r.subset_type): r["count"] for r in subsets}
    for cluster, n in sizes.items():
        assert counts.get((cluster, "Full"), 0) == n
        assert counts.get((cluster, "3rds"), 0) == n // 3
        assert counts.get((cluster, "17ths"), 0) == n // 17


def test_every_household_sits_with_its_nearest_centre(spark, small_dir):
    features = segmentation.household_features(spark, small_dir)
    centres = segments.lowest_id_centres(features)
    for r in segments.assign_clusters(features, centres).collect():
        distances = [round(sum((a - b) ** 2 for a, b in zip(r.features, c)), 9) for c in centres]
        assert r.cluster == distances.index(min(distances))
