"""Devices tuned in now, and lost messages."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from viewlens import schemas
from viewlens.sources import load
from viewlens.sources.topics import archive_topic, replay_topic
from viewlens.streaming import jobs, tuned
from viewlens.streaming.events import parse_view_events
from viewlens.streaming.offsets import lost_offsets


def _plain(records) -> dict:
    """Devices by station at the time of the latest event, from all records at once."""
    latest, now = {}, None
    for r in parse_view_events(records, "timestamp").collect():
        try:
            at = datetime.datetime.strptime(f"{r.event_date:08d}{r.event_time:06d}", "%Y%m%d%H%M%S")
        except (TypeError, ValueError):
            continue
        if r.device_id is None or at > r.timestamp:
            continue
        now = max(at, now or at)
        event = (at, -1 if r.station_num is None else r.station_num)
        latest[r.device_id] = max(event, latest.get(r.device_id, event))
    found = {}
    for at, station in latest.values():
        if now - at < datetime.timedelta(hours=4):
            found[station] = found.get(station, 0) + 1
    return {None if s == -1 else s: n for s, n in found.items()}


def _now(spark, out):
    return {r.station_num: r.devices for r in tuned.tuned_now(jobs.latest_snapshot(spark, out)).collect()}


def test_moves_time_outs_and_a_restart(spark, tmp_path):
    """Made-up messages of few devices, in several micro-batches and two runs."""
    rng = random.Random(3)
    start, rows = datetime.datetime(2026, 1, 5, 8), []
    for i in range(400):
        sent = start + datetime.timedelta(minutes=3 * i)
        at = sent - datetime.timedelta(seconds=rng.choice([0, 0, 60, 7200, 20000]))
        station = rng.choice(["7", "8", "9", ""])
        text = f"d{rng.randrange(40)},{at:%Y%m%d},{int(f'{at:%H%M%S}')},{station},EP1,{i}"
        rows.append((None, text.encode(), "viewing", 0, i, sent, 0))
    rows.append((None, f"late,20270101,0,7,EP1,1".encode(), "viewing", 0, 400, sent, 0))  # an event after its record
    rows.append((None, rows[-2][1], "viewing", 0, 401, sent, 0))
    records = spark.createDataFrame(rows, schemas.VIEW_STREAM)
    topic, out, checkpoint = (str(tmp_path / x) for x in ("topic", "out", "checkpoint"))
    for first, end in ((0, 250), (250, 402)):
        part = records.where((F.col("offset") >= first) & (F.col("offset") < end))
        archive_topic(part, f"{topic}/{first}", max_records=60)
        for file in (tmp_path / "topic" / str(first)).glob("part-*"):
            file.rename(tmp_path / "topic" / f"{first}-{file.name}")
        tuned.start_tuned_devices(replay_topic(spark, topic), out, checkpoint, available_now=True).awaitTermination()
        assert _now(spark, out) == _plain(records.where(F.col("offset") < end))
    assert len(list((tmp_path / "out").iterdir())) <= 8


def test_gaps_within_and_between_stretches(spark):
    present = {0: [0, 1, 2, 5, 9, 10, 11, 19, 20, 45], 1: [7, 8, 9], 2: [3, 3, 30]}
    at = lambda o: datetime.datetime(2026, 1, 5) + datetime.timedelta(seconds=o)
    rows = [(None, b"x", "viewing", p, o, at(o), 0) for p, offsets in present.items() for o in offsets]
    random.Random(1).shuffle(rows)
    got = sorted(map(tuple, lost_offsets(spark.createDataFrame(rows, schemas.VIEW_STREAM), stretch=10).collect()))
    want = [(0, 3, 4), (0, 6, 8), (0, 12, 18), (0, 21, 44), (2, 4, 29)]
    assert got == [(p, a, b, b - a + 1, at(a - 1), at(b + 1)) for p, a, b in want]


def test_only_devices_that_are_tuned_in_are_kept(spark):
    hour = 3600
    rows = [("a", 0, 7), ("a", 5 * hour, 8), ("b", hour, 7), ("c", hour + 1, 7), ("c", hour + 1, 9), ("d", 5 * hour, -1)]
    kept = tuned.latest_events(spark.createDataFrame(rows, "device_id string, since bigint, station int"))
    assert sorted(map(tuple, kept.collect())) == [("a", 5 * hour, 8), ("c", hour + 1, 9), ("d", 5 * hour, -1)]
    assert {r.station_num: r.devices for r in tuned.tuned_now(kept).collect()} == {8: 1, 9: 1, None: 1}
