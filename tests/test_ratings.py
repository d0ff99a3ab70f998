"""Broadcast audiences, viewing time and stored summaries of devices."""

from __future__ import annotations

import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same
from viewlens import schemas
from viewlens.operators import ratings, sketches
from viewlens.plans import ratings as jobs
from viewlens.plans import reference_sql
from viewlens.sources import load

QUERIES = {
    "broadcast_audience": jobs.broadcast_audience,
    "station_viewing_time": jobs.station_viewing_time,
    "audience_flow": jobs.audience_flow,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, small_dir, odd_dir, name):
    assert assert_same(QUERIES[name](spark, small_dir), reference_sql(name), small_dir) > 0
    assert_same(QUERIES[name](spark, odd_dir), reference_sql(name), odd_dir)


def _viewing(spark, rows):
    return spark.createDataFrame([("m", *r) for r in rows], schemas.VIEWING)


def _frame(spark, schema, **columns):
    """Rows with the named columns; all others are missing."""
    names = list(columns)
    rows = [{n: v for n, v in zip(names, values, strict=True)} for values in zip(*columns.values(), strict=True)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_overlapping_broadcasts_and_midnight(spark):
    airings = _frame(
        spark, schemas.AIRINGS,
        prog_code=["A", "A", "A", "B", "C"], title=["a"] * 5, air_date=["20260105"] * 3 + ["20260106"] * 2,
        air_time=["230000", "233000", "230000", "000000", "120000"], duration=[120.0, 60.0, 120.0, 50_000.0, 0.9],
    )
    # Made-up views: before, at the start of, and during the broadcasts, after midnight, and at the very end.
    viewing = _viewing(spark, [
        ("d1", 20260105, 225959, "1", "A"), ("d2", 20260105, 230000, "1", "A"), ("d3", 20260106, 1500, "1", "A"),
        ("d3", 20260106, 1500, "1", "A"), ("d4", 20260106, 10000, "1", "A"), ("d1", 20260131, 0, "1", "B"),
        ("d1", 20260231, 0, "1", "B"), ("d2", 20260110, 240000, "1", "B"),
    ])
    devices = _frame(spark, schemas.DEVICES, device_id=["d1", "d2", "d3", "d3"], household_id=[1, 2, 2, 3])
    households = _frame(spark, schemas.HOUSEHOLDS, household_id=["0000000001", "2", "2", "3"], household_size=[4, 3, 2, None])
    found = {
        (r.prog_code, r.start_time.strftime("%d %H%M")): (r.devices, r.viewers)
        for r in ratings.broadcast_audience(viewing, devices, households, airings).collect()
    }
    assert found == {("A", "05 2300"): (2, 3), ("A", "05 2330"): (1, 3), ("B", "06 0000"): (1, 4)}


def test_time_on_stations(spark):
    viewing = _viewing(spark, [
        ("d1", 20260105, 90000, "7", "A"), ("d1", 20260105, 91000, "8", "A"), ("d1", 20260105, 91000, "7", "A"),
        ("d1", 20260105, 92000, None, "A"), ("d1", 20260105, 90000, "7", "B"), ("d2", 20260105, 235500, "7", "A"),
        ("d3", 20260105, 91400, "8", "A"), ("d3", 20260105, 91430, "8", "A"), ("d3", 20260105, 91500, None, "A"),
    ])
    found = {(r.station_num, r.quarter_start): (r.seconds, r.devices, round(r.share, 6)) for r in ratings.station_viewing_time(viewing).collect()}
    at = lambda *t: datetime.datetime(2026, 1, *t)
    assert found[("7", at(5, 9))] == (600, 1, round(100 * 600 / 960, 6))
    assert found[("8", at(5, 9))] == (360, 2, 37.5)
    assert found[("8", at(5, 9, 15))] == (300, 1, 100.0)
    # Without a later event a stay lasts four hours.
    night = {t: v for (s, t), v in found.items() if t >= at(5, 23)}
    assert min(night) == at(5, 23, 45) and max(night) == at(6, 3, 45) and sum(v[0] for v in night.values()) == 4 * 3600


def test_switches_between_stations(spark):
    viewing = _viewing(spark, [
        # Made-up events, out of order and with a repeat: 7 to 8, then 8 to 7 exactly four hours later, then 7 again.
        ("d1", 20260105, 230000, "8", "A"), ("d1", 20260105, 225900, "7", "A"), ("d1", 20260105, 225900, "7", "A"),
        ("d1", 20260106, 30000, "7", "A"), ("d1", 20260106, 30100, "7", "A"), ("d1", 20260106, 30200, "8", "A"),
        # A second too late, an event without a station between two others, and two stations in the same second.
        ("d2", 20260105, 90000, "7", "A"), ("d2", 20260105, 130001, "8", "A"), ("d2", 20260105, 130002, None, "A"),
        ("d2", 20260105, 130003, "7", "A"), ("d2", 20260105, 130004, "8", "A"), ("d2", 20260105, 130004, "9", "A"),
    ])
    found = {(r.from_station, r.to_station): (r.switches, r.devices, round(r.share, 6)) for r in ratings.audience_flow(viewing).collect()}
    assert found == {("7", "8"): (2, 1, 66.666667), ("8", "7"): (1, 1, 100.0), ("7", "9"): (1, 1, 33.333333)}
    assert ratings.audience_flow(viewing.limit(0)).collect() == []


def _days(spark, folder):
    rows = load(spark, folder, "viewing").where("station_num IS NOT NULL AND device_id IS NOT NULL")
    day = F.try_to_date(F.col("event_date").cast("string"), "yyyyMMdd")
    return rows.select("station_num", day.alias("day"), "device_id").where("day IS NOT NULL").distinct().collect()


def test_days_delivered_one_by_one(spark, small_dir, tmp_path):
    viewing, path = load(spark, small_dir, "viewing"), str(tmp_path / "days")
    parts = [F.col("event_date") < 20260201, (F.col("event_date") >= 20260201) & (F.col("event_time") < 150000), (F.col("event_date") >= 20260201) & (F.col("event_time") >= 150000)]
    for delivery in (0, 1, 2, 1):
        sketches.add_delivery(viewing.where(parts[delivery]), path, str(delivery))
    exact = {}
    for r in _days(spark, small_dir):
        exact.setdefault(r.station_num, {}).setdefault(r.day, set()).add(r.device_id)
    rows = sketches.rolling_devices(sketches.stored_sketches(spark, path)).collect()
    assert len(rows) == sum(map(len, exact.values())) > 0
    for r in rows:
        for n in (1, 7, 28):
            days = [exact[r.station_num].get(r.view_date - datetime.timedelta(i), set()) for i in range(n)]
            count = len(set().union(*days))
            assert abs(r[f"devices_{n}"] - count) <= (0.05 * count if count >= 100 else 0)


def test_large_audiences_stay_within_five_percent(spark):
    ids = spark.range(60_000).select(F.col("id").cast("string").alias("device_id"), "id")
    viewing = ids.where("id < 40000").withColumn("station_num", F.lit("a")).union(
        ids.where("id >= 30000").withColumn("station_num", F.lit("b"))
    )
    row = sketches.station_overlap(viewing).first()
    assert abs(row.devices_either - 60_000) < 3000 and abs(row.devices_both - 10_000) < 3000


def test_overlap_of_all_stations(spark, small_dir):
    sets = {}
    for r in load(spark, small_dir, "viewing").where("station_num IS NOT NULL").select("station_num", "device_id").distinct().collect():
        sets.setdefault(r.station_num, set()).add(r.device_id)
    rows = {(r.station_a, r.station_b): (r.devices_either, r.devices_both) for r in jobs.station_overlap(spark, small_dir).collect()}
    assert set(rows) == set(itertools.combinations(sorted(sets), 2))
    for (a, b), (either, both) in rows.items():
        count = len(sets[a] | sets[b])
        assert abs(either - count) <= (0.05 * count if count >= 100 else 0)
        assert abs(both - len(sets[a] & sets[b])) <= (0.05 * count if count >= 100 else 0)


def test_a_station_seen_again_within_a_quarter_counts_its_device_once(spark):
    # Made-up views: back to station 1 in the same quarter, and again in the next one.
    viewing = _viewing(spark, [
        ("d1", 20260105, 80000, "1", "A"), ("d1", 20260105, 80200, "2", "A"), ("d1", 20260105, 80400, "1", "A"),
        ("d1", 20260105, 81600, "2", "A"), ("d1", 20260105, 81700, "1", "A"), ("d1", 20260105, 82900, None, "A"),
    ])
    found = ratings.station_viewing_time(viewing)
    rows = {(r.station_num, r.quarter_start.minute): (r.seconds, r.devices) for r in found.collect()}
    assert rows == {("1", 0): (780, 1), ("2", 0): (120, 1), ("1", 15): (780, 1), ("2", 15): (60, 1)}
    # No aggregate keeps a row for each device and quarter.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "quarter" in line and "device_id" in line]


def test_pairs_of_stations_are_work_for_all_partitions(spark, small_dir):
    pairs = sketches.station_overlap(load(spark, small_dir, "viewing"))
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
