"""Ingest cleaning: whole-row de-duplication, decoded codes and complete-row filters.

Each function is DataFrame in, DataFrame out. De-duplication is a hash aggregate on the kept columns, planned as a
map-side partial aggregate before the shuffle, so repeated rows collapse before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.codes import household_number, lenient_income, strict_income
from viewlens.functions.schedule import airing_end, airing_start

AIRING_COLUMNS = ("prog_code", "title", "genre", "air_date", "air_time", "duration")

# Household columns later jobs use, in output order.
HOUSEHOLD_COLUMNS = (
    "household_id",
    "household_size",
    "num_adults",
    "presence_children",
    "age_individual",
    "age_2",
    "vehicle_make",
    "net_worth",
    "income",
)

# Household columns that describe a household for the audience joins.
HOUSEHOLD_AUDIENCE_COLUMNS = ("household_id", "household_size", "presence_children", "net_worth", "income")


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN) in any column; repeated rows all stay."""
    return df.dropna(how="any")


def distinct_airings(airings: DataFrame) -> DataFrame:
    """The six airing columns with whole-row repeats collapsed."""
    return airings.select(*AIRING_COLUMNS).distinct()


def airing_times(airings: DataFrame) -> DataFrame:
    """Distinct airings with their wall-clock start and end and whether the start could be read."""
    start = airing_start("air_date", "air_time")
    return (
        distinct_airings(airings)
        .withColumn("start_time", start)
        .withColumn("end_time", airing_end("start_time", "duration"))
        .withColumn("valid", F.col("start_time").isNotNull())
    )


def clean_households(households: DataFrame) -> DataFrame:
    """Household rows with their integer number and strict income, reduced to the columns later jobs use.

    Rows equal in every kept column collapse; conflicting rows of one household all stay.
    """
    return (
        households.select(*HOUSEHOLD_COLUMNS)
        .distinct()
        .select(
            "household_id",
            household_number("household_id").alias("household_number"),
            *HOUSEHOLD_COLUMNS[1:],
            strict_income("income").alias("income_numeric"),
        )
    )


def clean_devices(devices: DataFrame) -> DataFrame:
    """Distinct (device_id, dma, household_id, zipcode); rows differing only in dma_code become one."""
    return devices.select("device_id", "dma", "household_id", "zipcode").distinct()


def clean_viewing(viewing: DataFrame) -> DataFrame:
    """Distinct (device_id, event_date, event_time, prog_code); station and operator codes are dropped."""
    return viewing.select("device_id", "event_date", "event_time", "prog_code").distinct()


def decode_incomes(households: DataFrame) -> DataFrame:
    """Every income code found, with its strict and lenient reading."""
    return (
        households.select("income")
        .distinct()
        .select(
            "income",
            strict_income("income").alias("strict_income"),
            lenient_income("income").alias("lenient_income"),
        )
    )


def household_numbers(households: DataFrame) -> DataFrame:
    """Each household id text with its integer number and how many rows carry it."""
    return (
        households.groupBy("household_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("household_id", household_number("household_id").alias("household_number"), "rows")
    )
