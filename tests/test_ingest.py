"""Ingest jobs, text round trips, the dataset profile and approximate distinct counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same
from viewlens.operators.profiling import approx_distinct_counts, orphans
from viewlens.plans import ingest, reference_sql
from viewlens.sources import load

QUERIES = {
    "load_airings": ingest.load_airings,
    "load_households": ingest.load_households,
    "load_devices": ingest.load_devices,
    "load_profiles": ingest.load_profiles,
    "airings_text_roundtrip": ingest.airings_text_roundtrip,
    "viewing_csv_roundtrip": ingest.viewing_csv_roundtrip,
    "dataset_profile": ingest.dataset_profile,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, small_dir, name):
    assert assert_same(QUERIES[name](spark, small_dir), reference_sql(name), small_dir) > 0


def test_quarantine_holds_exactly_the_unreadable_starts(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ingest")
    clean = ingest.run_load_airings(spark, f"{odd_dir}/airings.parquet", out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == clean.where(~F.col("valid")).count() > 0
    assert quarantine.where(F.col("start_time").isNotNull()).count() == 0


def test_airing_times_edge_cases(spark):
    from viewlens.operators.cleaning import airing_times
    from viewlens.operators.rules import aired_on_friday_13th

    rows = [
        ("P1", "t", "g", "20260212", "233000", 30.0),  # ends exactly at 00:00 on Friday 2026-02-13
        ("P2", "t", "g", "20260212", "233000", 29.9),  # 29 whole minutes: ends on the 12th
        ("P3", "t", "g", "20260213", "93000", 10.0),  # five-digit time: no start
        ("P4", "t", "g", "20260231", "120000", 10.0),  # no such date
        ("P5", "t", "g", "20260213", "120060", 10.0),  # second 60
        ("P6", "t", "g", "20260113", "120000", 10.0),  # a Tuesday the 13th
        ("P7", "t", "g", "20260213", "120000", None),  # Friday the 13th start, no duration
    ]
    airings = spark.createDataFrame(
        rows, "prog_code string, title string, genre string, air_date string, air_time string, duration float"
    )
    valid = {r.prog_code: r.valid for r in airing_times(airings).collect()}
    assert valid == {"P1": True, "P2": True, "P3": False, "P4": False, "P5": False, "P6": True, "P7": True}
    flags = {r.prog_code: r.flag for r in aired_on_friday_13th(airings).collect()}
    assert flags == {"P1": True, "P2": False, "P3": False, "P4": False, "P5": False, "P6": False, "P7": True}


def _exact(df, group, column):
    return {
        r[0]: r[1]
        for r in df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count_distinct(column)).collect()
    }


def test_approx_station_devices_within_tolerance(spark, medium_dir):
    viewing = load(spark, medium_dir, "viewing")
    exact = _exact(viewing, "station_num", "device_id")
    got = {r.station_num: r.devices for r in ingest.approx_station_devices(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    assert max(exact.values()) >= 100
    for key, true in exact.items():
        if true < 100:
            assert got[key] == true
        else:
            assert abs(got[key] - true) <= 0.05 * true


def test_approx_counts_exact_for_small_groups_with_odd_rows(spark):
    rows = [("a", "d1"), ("a", "d1"), ("a", None), (None, "d2"), ("b", "d3")] + [("c", f"x{i}") for i in range(150)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in approx_distinct_counts(df, "g", "v", "n").collect()}
    assert got == {"a": 1, "b": 1, "c": 150}


def test_households_round_trip_through_pipe_text(spark, odd_dir, tmp_path):
    from viewlens.sources import read_dataset, write_delimited

    households = load(spark, odd_dir, "households")
    path = str(tmp_path / "households")
    write_delimited(households, path, sep="|", header=False)
    back = read_dataset(spark, "households", path, fmt="text")
    assert back.schema == households.schema

    def blank_to_null(df):
        return df.select(
            *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        )

    assert blank_to_null(households).exceptAll(back).count() == 0
    assert back.exceptAll(blank_to_null(households)).count() == 0


def test_unknown_dataset_is_refused(spark):
    from viewlens.sources import read_dataset

    with pytest.raises(ValueError):
        read_dataset(spark, "ratings", "/nowhere")
    with pytest.raises(ValueError):
        read_dataset(spark, "devices", "/nowhere", fmt="text")


def test_command_line_runs_a_job(spark, odd_dir, capsys):
    from viewlens.__main__ import main

    assert main(["top_markets", odd_dir, "--rows", "5"]) == 0
    assert "device_count" in capsys.readouterr().out


def test_csv_columns_bind_by_position_not_by_header(spark, tmp_path):
    from viewlens.sources import read_dataset

    path = tmp_path / "viewing"
    path.mkdir()
    # Made-up rows under a header whose names differ from the declared ones.
    (path / "part-0.csv").write_text("a,b,c,d,e,f\nM1,dev1,20260105,93000,11187,EP1\nM2,dev2,x,,N/A,\n")
    rows = read_dataset(spark, "viewing", str(path), fmt="text").orderBy("device_id").collect()
    assert [tuple(r) for r in rows] == [
        ("M1", "dev1", 20260105, 93000, "11187", "EP1"),
        ("M2", "dev2", None, None, "N/A", None),
    ]


def test_profile_counts_nan_and_empty_text_as_present(spark):
    from viewlens.operators.profiling import column_counts

    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "x")], "score double, label string")
    got = {r.column_name: (r.row_count, r.non_null) for r in column_counts(df, "t").collect()}
    assert got == {"score": (3, 2), "label": (3, 2)}


def test_approx_market_devices_within_tolerance(spark, medium_dir):
    from viewlens.operators.audience import counting_devices

    counted = counting_devices(load(spark, medium_dir, "devices"), load(spark, medium_dir, "households"))
    exact = _exact(counted, "dma", "device_id")
    got = {r.dma: r.device_count for r in ingest.approx_market_devices(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for key, true in exact.items():
        assert got[key] == true if true < 100 else abs(got[key] - true) <= 0.05 * true


def test_large_groups_are_estimated_within_tolerance(spark):
    large = spark.range(100_000).select(F.lit("large").alias("g"), F.col("id").cast("string").alias("v"))
    small = spark.createDataFrame([("small", ""), ("small", "x"), ("small", "x"), ("small", None)], "g string, v string")
    got = {r.g: r.n for r in approx_distinct_counts(large.unionByName(small), "g", "v", "n").collect()}
    assert got["large"] == pytest.approx(100_000, rel=0.05) and got["small"] == 2


def test_orphans_on_hand_worked_rows(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert orphans("x.k", child, "y.k", parent).collect() == [("x.k", "y.k", 5, 1, 3, 2)]
    assert orphans("x.k", child.where("false"), "y.k", parent).collect() == [("x.k", "y.k", 0, 0, 0, 0)]


def test_viewing_is_loaded_from_comma_text(spark, tmp_path):
    # Made-up viewing lines.
    (tmp_path / "viewing.csv").write_text(
        "mso_code,device_id,event_date,event_time,station_num,prog_code\n"
        "M1,d1,20260105,93000,5,EP1\nM1,d1,20260105,93000,6,EP1\nM1,d2,20260105,93000,5,\n"
    )
    (tmp_path / "views.csv").write_text(
        "device_id,event_date,event_time,station_num,prog_code,household_id\n"
        "d1,20260105,93000,5,EP1,42\nd2,20260105,93000,5,,42\n"
    )
    viewing = ingest.run_load_viewing(spark, str(tmp_path / "viewing.csv"), str(tmp_path / "out"))
    assert sorted((r.device_id, r.prog_code) for r in viewing.collect()) == [("d1", "EP1"), ("d2", None)]
    views = ingest.run_load_station_views(spark, str(tmp_path / "views.csv"), str(tmp_path / "out"))
    assert [(r.device_id, r.household_id) for r in views.collect()] == [("d1", 42)]
