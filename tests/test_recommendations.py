"""Stations recommended to households, against reference SQL and hand-worked rows."""

from __future__ import annotations

import math
import random

from tests.comparison import assert_same
from viewlens import schemas
from viewlens.operators import recommendations
from viewlens.plans import audience, reference_sql
from viewlens.sources import load


def test_matches_reference(spark, small_dir, odd_dir):
    sql = reference_sql("recommend_stations")
    assert assert_same(audience.recommend_stations(spark, small_dir), sql, small_dir) > 0
    assert_same(audience.recommend_stations(spark, odd_dir), sql, odd_dir)


def test_matches_reference_without_broadcasts(spark, small_dir, tmp_path):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        views = load(spark, small_dir, "station_views")
        found = recommendations.recommend_stations(views, str(tmp_path), broadcast_rows=0)
        assert_same(found, reference_sql("recommend_stations"), small_dir)
    finally:
        spark.conf.set(name, before)


def _views(spark, pairs):
    """Made-up events of (household, station)."""
    return spark.createDataFrame([("d", "20260105", "90000", station, "P", home) for home, station in pairs], schemas.STATION_VIEWS)


def test_likeness_ties_and_rest(spark, tmp_path):
    # Household 4 shares no station with others, 5 has an event without a station; a repeated event changes nothing.
    views = _views(spark, [(1, 10), (1, 10), (1, 20), (1, 30), (2, 10), (3, 20), (3, 30), (4, 40), (5, None)])
    rows = recommendations.recommend_stations(views, str(tmp_path / "all")).collect()
    half = round(1 / math.sqrt(2 * 2), 9)
    assert sorted(map(tuple, rows)) == [(2, 1, 20, half), (2, 2, 30, half), (3, 1, 10, 2 * half)]
    first = recommendations.recommend_stations(views, str(tmp_path / "one"), n=1).collect()
    assert sorted((r.household_id, r.station_num) for r in first) == [(2, 20), (3, 10)]
    assert recommendations.recommend_stations(views.limit(0), str(tmp_path / "none")).collect() == []


def test_scores_make_no_row_for_each_pair_of_stations(spark, tmp_path):
    rng = random.Random(5)
    views = _views(spark, [(home, rng.randrange(30)) for home in range(200) for _ in range(rng.randrange(1, 12))])
    found = recommendations.recommend_stations(views, str(tmp_path / "matrix"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    joined = recommendations.recommend_stations(views, str(tmp_path / "joined"), broadcast_rows=0)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, joined.collect())) != []
