"""The distributed within-group numbering against a brute-force numbering, on random rows with ties and copies."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewlens.operators import segments

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from([0.0, 0.5, 1.0, 2.5]), st.integers(0, 12)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(1, 5))
def test_numbering_matches_brute_force(spark, rows, partitions):
    df = spark.createDataFrame(rows, "cluster int, distance_from_centroid double, household_id int")
    got = segments.rank_within_groups(
        df, "cluster", ["distance_from_centroid", "household_id"], name="rank", partitions=partitions
    ).collect()
    expected = []
    for cluster in sorted({r[0] for r in rows}):
        ordered = sorted(r for r in rows if r[0] == cluster)
        expected += [(c, d, h, i + 1) for i, (c, d, h) in enumerate(ordered)]
    assert sorted((r.cluster, r.distance_from_centroid, r.household_id, r.rank) for r in got) == sorted(expected)


POPULARITY = st.dictionaries(
    st.tuples(st.sampled_from(["M0", "M1", "M2", "M3"]), st.sampled_from([f"g{i}" for i in range(8)])),
    st.integers(1, 4),
    max_size=30,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(popularity=POPULARITY, n_markets=st.integers(0, 4), quota=st.integers(1, 3))
def test_allocation_matches_brute_force(spark, popularity, n_markets, quota):
    from viewlens.operators.markets import allocate_genres

    markets = [f"M{i}" for i in range(n_markets)]
    wealth = spark.createDataFrame(
        [(m, float(10 - i), i + 1) for i, m in enumerate(markets)], "dma string, wealth_score double, rank int"
    )
    pop = spark.createDataFrame(
        [(d, g, n) for (d, g), n in popularity.items()], "dma string, genre string, popularity bigint"
    )
    taken, expected = set(), {}
    for m in markets:
        ranked = sorted((-n, g) for (d, g), n in popularity.items() if d == m)
        chosen = [g for _, g in ranked if g not in taken][:quota]
        taken.update(chosen)
        expected[m] = chosen
    got = {r.dma: r.genres for r in allocate_genres(wealth, pop, quota=quota).collect()}
    assert got == expected
