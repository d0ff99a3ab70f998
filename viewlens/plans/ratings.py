"""Ratings jobs: audiences of single broadcasts, viewing time, switches, and distinct devices over days and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import ratings, sketches
from viewlens.session import run_folder
from viewlens.sources import load


def broadcast_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Devices and people that tuned in to every single broadcast while it was on air."""
    return ratings.broadcast_audience(*[load(spark, folder, t) for t in ("viewing", "devices", "households", "airings")])


def station_viewing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds and devices of each station in every quarter of an hour, with its share of all viewing."""
    return ratings.station_viewing_time(load(spark, folder, "viewing"))


def audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and on how many devices, viewers switch from each station to each other one."""
    return ratings.audience_flow(load(spark, folder, "viewing"))


def rolling_station_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices of each station in the 1, 7 and 28 days up to each day, from stored daily summaries."""
    path = run_folder(spark, "station_days")
    sketches.add_delivery(load(spark, folder, "viewing"), path, "first")
    return sketches.rolling_devices(sketches.stored_sketches(spark, path))


def station_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every two stations, the devices that watched either and those that watched both."""
    return sketches.station_overlap(load(spark, folder, "viewing"))
