"""The market-wealth job: rank markets by wealth and give the richest their most popular genres exclusively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import markets
from viewlens.session import run_folder
from viewlens.sources import load, write_table


def run(
    spark: SparkSession, folder: str, out: str, k: int = 10, quota: int = 11, views: DataFrame | None = None
) -> DataFrame:
    """Writes the wealth ranking to ``out``/market_wealth and the allocation to ``out``/genre_allocation.

    ``views`` are the stored ``household_views`` of the inputs, if there are any.
    """
    viewing = load(spark, folder, "viewing")
    devices = load(spark, folder, "devices")
    households = load(spark, folder, "households")
    airings = load(spark, folder, "airings")
    wealth = write_table(markets.market_wealth(devices, households, k=k), f"{out}/market_wealth")
    popularity = markets.genre_popularity(viewing, devices, airings, markets=wealth, views=views)
    allocation = markets.allocate_genres(wealth, popularity, quota=quota)
    return write_table(allocation, f"{out}/genre_allocation")


def allocate_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten richest markets, each with its eleven most popular genres not taken by a richer market."""
    return run(spark, folder, run_folder(spark, "allocate_genres"))


def market_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten markets with the highest wealth score."""
    return markets.market_wealth(load(spark, folder, "devices"), load(spark, folder, "households"), k=10)


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing of each trimmed genre per market."""
    return markets.genre_popularity(
        load(spark, folder, "viewing"), load(spark, folder, "devices"), load(spark, folder, "airings")
    )
