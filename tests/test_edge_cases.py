"""Hand-built rows for the cases clean tables rarely hold: repeats, NULLs, conflicting rows, orphans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewlens import schemas
from viewlens.operators import audience, cleaning, markets, rules, segments
from viewlens.streaming import counts as C

AIRING_TYPES = "prog_code string, title string, genre string, air_date string, air_time string, duration float"


def _households(spark, rows):
    """Household rows given as dicts of the columns that matter; the other columns stay NULL."""
    names = schemas.HOUSEHOLDS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.HOUSEHOLDS)


def _devices(spark, rows):
    return spark.createDataFrame(rows, schemas.DEVICES)


def _viewing(spark, pairs):
    return spark.createDataFrame(
        [("M1", d, 20260105, 120000, "11187", p) for d, p in pairs], schemas.VIEWING
    )


def _airings(spark, rows):
    return spark.createDataFrame(rows, AIRING_TYPES)


def test_income_codes(spark):
    hh = _households(spark, [{"household_id": "1", "income": v} for v in ["A", "D", "7", "a", "", "-2", " 7", "3.7", None]])
    got = {r.income: (r.strict_income, r.lenient_income) for r in cleaning.decode_incomes(hh).collect()}
    assert got == {
        "A": (10, 10), "D": (13, 13), "7": (7, 7), "a": (None, None), "": (None, None),
        "-2": (None, -2), " 7": (None, 7), "3.7": (None, None), None: (None, None),
    }


def test_household_numbers(spark):
    hh = _households(spark, [{"household_id": v} for v in ["0007", "7", "x", "99999999999999999999999", "0007"]])
    got = {r.household_id: (r.household_number, r.rows) for r in cleaning.household_numbers(hh).collect()}
    assert got == {"0007": (7, 2), "7": (7, 1), "x": (None, 1), "99999999999999999999999": (None, 1)}


def test_longer_than_average_with_repeats_and_null(spark):
    rows = [("P1", "t", "g", "20260105", "120000", d) for d in (30.0, 60.0, 90.0, None)]
    rows.append(rows[2])  # a whole-row repeat must not weigh twice in the mean
    flags = {r.duration: r.longer_than_average for r in rules.longer_than_average(_airings(spark, rows)).collect()}
    assert flags == {30.0: False, 60.0: False, 90.0: True, None: None}


def test_close_age_pair_and_vehicle_owner(spark):
    hh = _households(spark, [
        {"household_id": "0001", "num_adults": 2, "age_individual": 40, "age_2": 46},
        {"household_id": "0002", "num_adults": 2, "age_individual": 40, "age_2": 47},
        {"household_id": "0003", "num_adults": 2, "age_individual": 40, "age_2": None},
        {"household_id": "0004", "vehicle_make": "91"},
    ])
    devices = _devices(spark, [(f"d{i}", "X", "1", i, 10000) for i in range(1, 5)])
    viewing = _viewing(spark, [("d1", "P1"), ("d2", "P2"), ("d3", "P3"), ("d4", "P4"), ("d9", "P5")])
    airings = _airings(spark, [(f"P{i}", "t", "g", "20260105", "120000", 30.0) for i in range(1, 6)])
    pair = {r.prog_code: r.flag for r in rules.watched_by("close_age_pair", airings, viewing, devices, hh).collect()}
    owner = {r.prog_code: r.flag for r in rules.watched_by("vehicle_owner", airings, viewing, devices, hh).collect()}
    assert pair == {"P1": True, "P2": False, "P3": False, "P4": False, "P5": False}
    assert owner == {"P1": False, "P2": False, "P3": False, "P4": True, "P5": False}


def test_low_income_counts_device_rows_or_devices(spark):
    hh = _households(spark, [{"household_id": "1", "income": "1"}, {"household_id": "2", "income": "9"}])
    devices = _devices(spark, [
        ("a", "X", "1", 1, 10000), ("b", "X", "1", 1, 10000), ("c", "X", "1", 1, 10000),
        ("c", "X", "1", 1, 10001),  # the same device under a second zip code
        ("e", "X", "1", 2, 10000),
    ])
    viewing = _viewing(spark, [("a", "P1"), ("e", "P2")])
    airings = _airings(spark, [("P1", "t", "g", "20260105", "120000", 30.0), ("P2", "t", "g", "20260105", "120000", 30.0)])
    rows = {r.prog_code: r.flag for r in rules.watched_by("low_income_many_devices", airings, viewing, devices, hh).collect()}
    assert rows == {"P1": True, "P2": False}
    strict = rules.watched_by("low_income_many_devices", airings, viewing, devices, hh, distinct_devices=True)
    assert {r.prog_code: r.flag for r in strict.collect()} == {"P1": False, "P2": False}


def test_genre_and_word_rules(spark):
    rows = [
        ("P1", "The Call", "News, Art", "20260105", "120000", 30.0),
        ("P2", "the the", "art", "20260105", "120000", 30.0),
        ("P3", "The Call!", "Martial Arts", "20260105", "120000", 30.0),
        ("P4", None, None, "20260105", "120000", 30.0),
    ]
    airings = _airings(spark, rows)
    genre = {r.prog_code: r.has_listed_genre for r in rules.has_listed_genre(airings).collect()}
    words = {r.prog_code: r.has_listed_words for r in rules.has_listed_words(airings).collect()}
    assert genre == {"P1": True, "P2": False, "P3": False, "P4": False}
    assert words == {"P1": True, "P2": False, "P3": False, "P4": False}


def test_null_duration_makes_the_score_null_and_counts_in_the_ratio(spark):
    rows = [
        ("P1", "Call the Better", "Art", "20260213", "120000", None),
        ("P1", "Call the Better", "Art", "20260213", "120000", 10.0),
        ("P2", "Plain", "News", "20260105", "120000", 10.0),
    ]
    airings = _airings(spark, rows)
    empty_hh = _households(spark, [{"household_id": "1"}])
    empty_dev = _devices(spark, [("d", "X", "1", 1, 1)])
    empty_view = _viewing(spark, [("d", "P9")])
    scored = rules.score_airings(airings, empty_view, empty_dev, empty_hh)
    by_duration = {r.duration: (r.num_true, r.is_malicious) for r in scored.collect()}
    assert by_duration[None] == (None, None)
    report = {r.title: r for r in rules.title_ratios(scored).collect()}
    assert report["Call the Better"].total_broadcasts == 2


def test_title_ratio_threshold_is_strict(spark):
    scored = spark.createDataFrame(
        [("A", m) for m in (True, True, False, False, False)] + [("B", m) for m in (True, True, True, False, False)]
        + [(None, True)],
        "title string, is_malicious boolean",
    )
    report = rules.suspicious_titles(scored).collect()
    assert [(r.title, r.rank, r.titles_above) for r in report] == [(None, 1, 2), ("B", 2, 2)]


def test_reach_counts_a_household_once_and_takes_its_largest_size(spark):
    hh = _households(spark, [
        {"household_id": "0001", "household_size": 4},
        {"household_id": "0002", "household_size": 2},
        {"household_id": "2", "household_size": 5},  # a conflicting row of household 2
    ])
    devices = _devices(spark, [("a", "X", "1", 1, 1), ("b", "X", "1", 1, 1), ("c", "Y", "2", 2, 1)])
    viewing = _viewing(spark, [("a", "P1"), ("b", "P2"), ("a", "P1"), ("c", "P1"), ("z", "P1")])
    airings = _airings(spark, [("P1", "x", "News", None, None, None), ("P2", "y", "News", None, None, None)])
    top = {r.genre: r.total_people for r in audience.top_genres(viewing, devices, hh, airings).collect()}
    assert top == {"News": 9}
    counts = {r.dma: (r.device_count, r.total_people) for r in audience.market_device_counts(devices, hh).collect()}
    assert counts == {"X": (2, 4), "Y": (1, 7)}


def test_market_wealth_and_its_empty_case(spark):
    hh = _households(spark, [
        {"household_id": "1", "net_worth": 8, "income": "D"},
        {"household_id": "2", "net_worth": 4, "income": None},
        {"household_id": "3", "net_worth": 2, "income": "5"},
        {"household_id": "4", "net_worth": 10, "income": "1"},
    ])
    devices = _devices(spark, [("a", "X", "1", 1, 1), ("b", "X", "1", 2, 1), ("c", "Y", "2", 3, 1), ("d", "Unknown", "0", 4, 1)])
    scores = {r.dma: r.wealth_score for r in markets.market_wealth(devices, hh).collect()}
    assert scores == {"X": pytest.approx(1.6), "Y": pytest.approx(0.584615, abs=1e-6)}
    broke = _households(spark, [{"household_id": "1", "net_worth": 0, "income": "D"}])
    assert markets.market_wealth(devices, broke).count() == 0


def test_genre_popularity_counts_titles_and_markets(spark):
    devices = _devices(spark, [("a", "X", "1", 1, 1), ("b", "Y", "2", 1, 1)])
    viewing = _viewing(spark, [("a", "P1"), ("a", "P1")])
    airings = _airings(spark, [("P1", "one", "News", None, None, None), ("P1", "two", "News", None, None, None)])
    got = {(r.dma, r.genre): r.popularity for r in markets.genre_popularity(viewing, devices, airings).collect()}
    assert got == {("X", "News"): 2, ("Y", "News"): 2}


def test_min_max_scaling_and_unseen_one_hot(spark):
    rows = [(i, v, 3, 1, 1, 1, 1, lab, "R", "S", "O", "F", "HS") for i, (v, lab) in
            enumerate([(1, "b"), (2, "a"), (4, "c"), (9, "c")])]
    rows.append((9, None, 3, 1, 1, 1, 1, "z", "R", "S", "O", "F", "HS"))  # incomplete: left out of fitting
    profiles = spark.createDataFrame(rows, schemas.PROFILES)
    scaled = {r.household_id: (r.household_size, r.num_adults) for r in segments.scale_min_max(profiles).collect()}
    assert scaled == {0: (0.0, 0.5), 1: (0.125, 0.5), 2: (0.375, 0.5), 3: (1.0, 0.5)}
    labels = segments.label_frequencies(profiles, ["marital_status"]).orderBy("label_index").collect()
    assert [r.label for r in labels] == ["c", "a", "b"]
    model = segments.category_encoder(["marital_status"]).fit(segments.complete_profiles(profiles))
    unseen = spark.createDataFrame([("a",), ("z",)], "marital_status string")
    from pyspark.ml.functions import vector_to_array

    vectors = [r.v for r in model.transform(unseen).select(vector_to_array("marital_status_onehot").alias("v")).collect()]
    assert vectors == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]


def test_station_lift_against_all_viewing(spark):
    subsets = spark.createDataFrame(
        [(1, 0, "Full"), (2, 1, "Full")], "household_id bigint, cluster int, subset_type string"
    )
    events = spark.createDataFrame(
        [(1, 1)] * 3 + [(1, 2)] + [(2, 2)] * 2 + [(3, 1)] + [(3, 3)] * 3, "household_id bigint, station_num int"
    )
    got = {(r.cluster, r.station_num): round(r.diff_rank, 6) for r in segments.station_lift(subsets, events).collect()}
    assert got == {(0, 1): 35.0, (0, 2): -5.0, (1, 2): 70.0}


def test_streaming_lift_on_a_snapshot(spark):
    counts = spark.createDataFrame(
        [(0, 1, 3), (0, 2, 1), (1, 2, 2), (1, None, 2)], "cluster int, station_num int, views bigint"
    )
    got = {(r.cluster, r.station_num): round(r.diff_rank, 6) for r in C.cumulative_lift(counts).collect()}
    assert got == {(0, 1): 37.5, (0, 2): -12.5, (1, 2): 12.5, (1, None): 25.0}
    summary = C.running_summary(counts).collect()[0]
    assert (summary.records, summary.active_clusters, summary.stations) == (8, 2, 3)


def test_subset_sizes_per_cluster(spark):
    rows = [(i, 0, float(i)) for i in range(51)] + [(100 + i, 1, float(i)) for i in range(2)]
    assigned = spark.createDataFrame(rows, "household_id bigint, cluster int, distance_from_centroid float")
    counts = {
        (r.cluster, r.subset_type): r["count"]
        for r in segments.systematic_subsets(assigned).groupBy("cluster", "subset_type").count().collect()
    }
    assert counts == {(0, "Full"): 51, (0, "3rds"): 17, (0, "17ths"): 3, (1, "Full"): 2}
