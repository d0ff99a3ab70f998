"""Distinct devices from stored summaries: theta sketches that can be merged over days and intersected over stations.

A sketch of 2^14 entries is exact until it is full and about 1 % off beyond. It has a fixed size, so a day of viewing
shrinks to one short row for each station, and no later question needs the viewing rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.functions.schedule import event_instant

ENTRIES = 14


def device_sketch() -> Column:
    """Sketch of the distinct device_id of a group. Sketches skip empty text, so every value gets a prefix."""
    return F.theta_sketch_agg(F.concat(F.lit("="), F.col("device_id")), ENTRIES)


def daily_sketches(viewing: DataFrame) -> DataFrame:
    """(station_num, view_date, sketch): the devices of each station and day. Rows without a real date are left out."""
    day = event_instant("event_date", F.lit(0)).cast("date")
    rows = viewing.select("station_num", "device_id", day.alias("view_date"))
    rows = rows.where(F.col("station_num").isNotNull() & F.col("view_date").isNotNull())
    return rows.groupBy("station_num", "view_date").agg(device_sketch().alias("sketch"))


def add_delivery(viewing: DataFrame, path: str, delivery: str) -> None:
    """Adds the summaries of newly delivered viewing rows to the store at ``path``.

    Late rows add to the day that they carry. A ``delivery`` that is stored again replaces itself.
    """
    daily_sketches(viewing).write.mode("overwrite").parquet(f"{path}/delivery={delivery}")


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    """One sketch for each station and day from all deliveries."""
    rows = spark.read.parquet(path)
    return rows.groupBy("station_num", "view_date").agg(F.theta_union_agg("sketch", ENTRIES).alias("sketch"))


def rolling_devices(daily: DataFrame, days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Distinct devices of each station in the ``days`` that end on each of its days, as ``devices_N``."""
    order = F.unix_date("view_date")
    ends_here = Window.partitionBy("station_num").orderBy(order)
    count = lambda n: F.theta_sketch_estimate(
        F.theta_union_agg("sketch", ENTRIES).over(ends_here.rangeBetween(1 - n, Window.currentRow))
    )
    return daily.select("station_num", "view_date", *[count(n).cast("bigint").alias(f"devices_{n}") for n in days])


def station_overlap(viewing: DataFrame) -> DataFrame:
    """(station_a, station_b, devices_either, devices_both) for every two stations.

    Viewing is read once. What is compared are sketches, one for each station, so the work for a pair doesn't grow with
    the audience, and a device that watches hundreds of stations makes no pairs of rows.
    """
    rows = viewing.select("station_num", "device_id").where(F.col("station_num").isNotNull())
    sketches = rows.groupBy("station_num").agg(device_sketch().alias("sketch"))
    a, b = (sketches.select(F.col("station_num").alias(f"station_{x}"), F.col("sketch").alias(x)) for x in "ab")
    # Sketches are few and small, but their pairs are work for all cores: a given number keeps the partitions apart.
    parts = int(viewing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = a.repartition(parts).join(F.broadcast(b), F.col("station_a") < F.col("station_b"))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select(
        "station_a",
        "station_b",
        count(F.theta_union("a", "b", ENTRIES)).alias("devices_either"),
        count(F.theta_intersection("a", "b")).alias("devices_both"),
    )
