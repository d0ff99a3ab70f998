"""Ratings: who was tuned in while a broadcast was on air, how long each station is watched, and where viewers go next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.schedule import event_instant
from viewlens.operators.audience import device_links, household_sizes
from viewlens.operators.cleaning import airing_times
from viewlens.operators.measures import share_percent

HOUR = 3600
QUARTER = 900
# Widths of the time buckets that broadcasts are sorted into: an hour, and four times the width before.
WIDTHS = tuple(HOUR * 4**i for i in range(16))


def seconds(instant: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock time."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), instant)


def from_seconds(count: Column) -> Column:
    return F.timestamp_add("SECOND", count, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def broadcasts(airings: DataFrame) -> DataFrame:
    """Distinct (prog_code, start_time, end_time) of the schedule that last at least a second."""
    times = airing_times(airings).where(F.col("end_time") > F.col("start_time"))
    return times.select("prog_code", "start_time", "end_time").distinct()


def tuned_devices(viewing: DataFrame, shown: DataFrame) -> DataFrame:
    """Distinct (prog_code, start_time, end_time, device_id): views of the program while the broadcast was on air.

    An interval join without comparing all views of a program with all its broadcasts. Each broadcast lies in at most
    two time buckets of the smallest width that is not below its length. A view looks into one bucket of each width
    that occurs, usually two or three, and only there are the exact times compared.
    """
    length = seconds("end_time") - seconds("start_time")
    width = F.coalesce(*[F.when(length <= w, F.lit(w).cast("bigint")) for w in WIDTHS])
    shown = shown.withColumn("width", width)
    first, last = (F.floor(s / F.col("width")) for s in (seconds("start_time"), seconds("end_time") - 1))
    slots = shown.withColumn("bucket", F.explode(F.sequence(first, last)))
    views = viewing.where(F.col("device_id").isNotNull() & F.col("prog_code").isNotNull()).select(
        "device_id", "prog_code", event_instant("event_date", "event_time").alias("seen_at")
    )
    widths = shown.agg(F.collect_set("width")).scalar()
    views = views.where(F.col("seen_at").isNotNull()).distinct().withColumn("width", F.explode(widths))
    views = views.withColumn("bucket", F.floor(seconds("seen_at") / F.col("width")))
    on_air = (F.col("seen_at") >= F.col("start_time")) & (F.col("seen_at") < F.col("end_time"))
    return (
        views.join(slots, ["prog_code", "width", "bucket"], "inner")
        .where(on_air)
        .select("prog_code", "start_time", "end_time", "device_id")
        .distinct()
    )


def broadcast_audience(viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame) -> DataFrame:
    """Every broadcast with the devices that tuned in while it was on air, and the people in their households."""
    key = ["prog_code", "start_time", "end_time"]
    shown = broadcasts(airings)
    tuned = tuned_devices(viewing, shown)
    homes = device_links(devices).join(household_sizes(households), F.col("household_id") == F.col("household_number"))
    people = tuned.join(homes, "device_id").select(*key, "household_number", "household_size").distinct()
    counts = tuned.groupBy(*key).agg(F.count(F.lit(1)).alias("devices"))
    viewers = people.groupBy(*key).agg(F.sum("household_size").alias("viewers"))
    none = F.lit(0).cast("bigint")
    return shown.join(counts, key, "left").join(viewers, key, "left").select(
        *key, F.coalesce("devices", none).alias("devices"), F.coalesce("viewers", none).alias("viewers")
    )


def device_events(viewing: DataFrame) -> DataFrame:
    """(device_id, start, station_num): at most one event for each device and second, the one with the highest station.

    ``start`` is in seconds since 1970. Repeats collapse before the rows of a device come together.
    """
    at = seconds(event_instant("event_date", "event_time"))
    events = viewing.select("device_id", "station_num", at.alias("start")).where(
        F.col("device_id").isNotNull() & F.col("start").isNotNull()
    )
    return events.groupBy("device_id", "start").agg(F.max("station_num").alias("station_num"))


def stays(viewing: DataFrame, longest: int = 4 * HOUR) -> DataFrame:
    """(device_id, start, station_num, end): each event's stay on its station.

    A stay ends with the device's next later event, ``longest`` seconds after its own at the latest.
    """
    events = device_events(viewing)
    later = F.lead("start").over(Window.partitionBy("device_id").orderBy("start"))
    return events.withColumn("end", F.least(later, F.col("start") + longest)).where(F.col("station_num").isNotNull())


def station_viewing_time(viewing: DataFrame) -> DataFrame:
    """(station_num, quarter_start, seconds, devices, share): time spent on each station in each quarter of an hour."""
    quarter = lambda at: F.floor(at / QUARTER) * QUARTER
    step = F.lit(QUARTER).cast("bigint")
    # A device's stays come in order and don't overlap. So it is counted at a station in every quarter that a stay touches, but
    # for the first one if its stay there before has touched that too. No row for each device and quarter has to be kept.
    before = F.lag("end").over(Window.partitionBy("device_id", "station_num").orderBy("start"))
    cut = stays(viewing).withColumn("counted", F.coalesce(quarter(before - 1), F.lit(-1).cast("bigint")))
    cut = cut.withColumn("quarter", F.explode(F.sequence(quarter(F.col("start")), quarter(F.col("end") - 1), step)))
    spent = F.least("end", F.col("quarter") + QUARTER) - F.greatest("start", "quarter")
    by_station = cut.groupBy("station_num", "quarter").agg(
        F.sum(spent).alias("seconds"), F.count_if(F.col("quarter") != F.col("counted")).alias("devices")
    )
    return by_station.select(
        "station_num",
        from_seconds(F.col("quarter")).alias("quarter_start"),
        "seconds",
        "devices",
        share_percent(F.col("seconds"), F.sum("seconds").over(Window.partitionBy("quarter"))).alias("share"),
    )


def audience_flow(viewing: DataFrame, longest: int = 4 * HOUR) -> DataFrame:
    """(from_station, to_station, switches, devices, share): where devices go when they leave a station.

    A switch is an event whose device's next one is on another station, at most ``longest`` seconds later. An event
    without a station is no switch, and separates the ones around it.
    """
    device = Window.partitionBy("device_id").orderBy("start")
    moves = device_events(viewing).select(
        "device_id",
        F.col("station_num").alias("from_station"),
        F.lead("station_num").over(device).alias("to_station"),
        (F.lead("start").over(device) - F.col("start")).alias("gap"),
    )
    moves = moves.where((F.col("gap") <= longest) & (F.col("from_station") != F.col("to_station")))
    by_device = moves.groupBy("from_station", "to_station", "device_id").agg(F.count(F.lit(1)).alias("switches"))
    flows = by_device.groupBy("from_station", "to_station").agg(
        F.sum("switches").alias("switches"), F.count(F.lit(1)).alias("devices")
    )
    away = F.sum("switches").over(Window.partitionBy("from_station"))
    return flows.withColumn("share", share_percent(F.col("switches"), away))
