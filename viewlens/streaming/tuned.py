"""The devices that are tuned to each station now, kept from the viewing topic.

The latest event of each device that is still tuned in lies in a table, which each micro-batch writes anew from the one
before it and its own events, so a repeated batch changes nothing. A device that moves on has its row replaced, and leaves the
table when its time runs out, so the table holds the devices of the last four hours, however long the topic is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlens.functions.schedule import event_instant
from viewlens.operators.ratings import seconds
from viewlens.streaming.events import parse_view_events
from viewlens.streaming.jobs import drop_older, for_each_batch, write_batch

# A device without a later event counts as tuned in for so many seconds.
LONGEST_STAY = 4 * 3600
# Stands for a missing station, which comes before all others.
NO_STATION = -1


def tuning_events(parsed: DataFrame) -> DataFrame:
    """(device_id, since, station) of parsed messages with a device and a real event time not after their ``timestamp``."""
    since = seconds(event_instant("event_date", "event_time"))
    real = F.col("device_id").isNotNull() & (F.timestamp_seconds(since) <= F.col("timestamp"))
    return parsed.where(real).select(
        "device_id", since.alias("since"), F.coalesce("station_num", F.lit(NO_STATION)).alias("station")
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Each device's latest event, unless it is ``LONGEST_STAY`` older than the latest of all."""
    now = events.agg(F.max("since")).scalar()
    recent = events.where(F.col("since") > now - LONGEST_STAY)
    latest = recent.groupBy("device_id").agg(F.max(F.struct("since", "station")).alias("latest"))
    return latest.select("device_id", "latest.since", "latest.station")


def start_tuned_devices(records: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Writes the latest event of every device that is tuned in to ``out`` after every micro-batch of the topic."""
    written = []

    def handle(parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        parsed.persist()  # so that a field's text is not read anew wherever an event's time is computed from it
        try:
            known = [spark.read.parquet(f"{out}/batch_id={batch_id - 1}")] if batch_id >= 0 else []
            write_batch(latest_events(reduce(DataFrame.unionByName, known, tuning_events(parsed))), out, batch_id)
        finally:
            parsed.unpersist()
        written.append(f"{out}/batch_id={batch_id}")
        drop_older(spark, written)

    return for_each_batch(parse_view_events(records, "timestamp"), handle, checkpoint, **trigger)


def tuned_now(snapshot: DataFrame) -> DataFrame:
    """(station_num, devices) from the newest snapshot; a missing station is one of its own."""
    counts = snapshot.groupBy("station").agg(F.count(F.lit(1)).alias("devices"))
    return counts.select(F.nullif("station", F.lit(NO_STATION)).alias("station_num"), "devices")
