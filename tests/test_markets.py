"""Market wealth, genre popularity and the genre allocation against their reference SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same
from viewlens.operators.markets import allocate_genres
from viewlens.plans import reference_sql, wealth

QUERIES = {
    "market_wealth": wealth.market_wealth,
    "genre_popularity": wealth.genre_popularity,
    "allocate_genres": wealth.allocate_genres,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, small_dir, name):
    assert assert_same(QUERIES[name](spark, small_dir), reference_sql(name), small_dir) > 0


def test_allocation_skips_taken_genres_and_keeps_empty_lists(spark):
    wealth_rows = spark.createDataFrame(
        [("X", 3.0, 1), ("Y", 2.0, 2), ("Z", 1.0, 3), ("W", 0.5, 4)], "dma string, wealth_score double, rank int"
    )
    popularity = spark.createDataFrame(
        [("X", "a", 9), ("X", "b", 8), ("X", "c", 7), ("Y", "a", 9), ("Y", "c", 8), ("Y", "d", 7),
         ("Y", "e", 6), ("Z", "b", 5)],
        "dma string, genre string, popularity bigint",
    )
    rows = allocate_genres(wealth_rows, popularity, quota=2).orderBy("rank").collect()
    assert [(r.dma, r.genres) for r in rows] == [("X", ["a", "b"]), ("Y", ["c", "d"]), ("Z", []), ("W", [])]


def test_allocation_of_no_markets_is_empty(spark):
    wealth_rows = spark.createDataFrame([], "dma string, wealth_score double, rank int")
    popularity = spark.createDataFrame([("X", "a", 1)], "dma string, genre string, popularity bigint")
    assert allocate_genres(wealth_rows, popularity).count() == 0


def test_wealth_job_writes_both_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "wealth")
    allocation = wealth.run(spark, small_dir, out)
    ranking = spark.read.parquet(f"{out}/market_wealth")
    assert ranking.count() == allocation.count() == spark.read.parquet(f"{out}/genre_allocation").count() > 0
    assert sorted(r.rank for r in allocation.collect()) == sorted(r.rank for r in ranking.collect())
