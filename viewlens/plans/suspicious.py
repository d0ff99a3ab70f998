"""The suspicious-broadcast job and its building blocks as stand-alone queries.

The job reads the schedule, viewing, devices and demographics with their declared layouts, scores every distinct
airing by the seven rules, writes the scored airings, and from that table writes the report of titles whose
share of malicious airings is above 0.4, the top twenty first. Repeated rows of every input collapse in the
first aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import cleaning, rules
from viewlens.session import run_folder
from viewlens.sources import load, write_table


def _inputs(spark: SparkSession, folder: str):
    return (
        load(spark, folder, "airings"),
        load(spark, folder, "viewing"),
        load(spark, folder, "devices"),
        load(spark, folder, "households"),
    )


def run(
    spark: SparkSession, folder: str, out: str, above: float = 0.4, k: int = 20, views: DataFrame | None = None
) -> DataFrame:
    """Scores the airings into ``out``/scored_airings and writes the report to ``out``/suspicious_titles.

    ``views`` are the stored ``household_views`` of the inputs, if there are any.
    """
    scored = write_table(rules.score_airings(*_inputs(spark, folder), views=views), f"{out}/scored_airings")
    return write_table(rules.suspicious_titles(scored, above=above, k=k), f"{out}/suspicious_titles")


def suspicious_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose share of malicious airings exceeds 0.4, the top twenty first."""
    return run(spark, folder, run_folder(spark, "suspicious_titles"))


def score_airings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct airing with its seven rule flags and score, written as the scored airings table."""
    out = run_folder(spark, "score_airings")
    return write_table(rules.score_airings(*_inputs(spark, folder)), f"{out}/scored_airings")


def longer_than_average(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airings flagged when they run longer than the schedule's average airing."""
    return rules.longer_than_average(load(spark, folder, "airings"))


def has_listed_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airings flagged when their genre list holds a listed genre."""
    return rules.has_listed_genre(load(spark, folder, "airings"))


def has_listed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airings flagged when their title holds two different listed words."""
    return rules.has_listed_words(load(spark, folder, "airings"))


def aired_on_friday_13th(spark: SparkSession, folder: str) -> DataFrame:
    """Programs with an airing that starts on, or runs into, a Friday the 13th."""
    return rules.aired_on_friday_13th(load(spark, folder, "airings"))


def watched_by_vehicle_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Programs watched on a device of a household owning a vehicle of make 91."""
    return rules.watched_by("vehicle_owner", *_inputs(spark, folder))


def watched_by_close_age_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Programs watched in a household of two adults whose ages differ by at most six years."""
    return rules.watched_by("close_age_pair", *_inputs(spark, folder))


def watched_by_low_income_many_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Programs watched by a household with over three device rows and below-average income."""
    return rules.watched_by("low_income_many_devices", *_inputs(spark, folder))


def reference_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table thresholds: average duration and income, maxima of net worth and income."""
    return rules.reference_averages(load(spark, folder, "airings"), load(spark, folder, "households"))


def household_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Device rows and distinct devices per household."""
    return rules.household_device_counts(load(spark, folder, "devices"))


def decode_income(spark: SparkSession, folder: str) -> DataFrame:
    """Every income code with its strict and lenient reading."""
    return cleaning.decode_incomes(load(spark, folder, "households"))


def normalize_household_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every household id text with its integer number and row count."""
    return cleaning.household_numbers(load(spark, folder, "households"))


def suspicious_viewing_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, the share of its distinct viewing pairs that fall on programs with a malicious airing."""
    airings, viewing, devices, households = _inputs(spark, folder)
    scored = write_table(
        rules.score_airings(airings, viewing, devices, households),
        f"{run_folder(spark, 'suspicious_viewing_by_market')}/scored_airings",
    )
    return rules.suspicious_viewing_by_market(scored, viewing, devices)


def tune_suspicion_rules(spark: SparkSession, folder: str) -> DataFrame:
    """How many airings are malicious and titles suspicious when one setting of the rules changes."""
    airings, viewing, devices, households = _inputs(spark, folder)
    scored = write_table(
        rules.score_airings(airings, viewing, devices, households),
        f"{run_folder(spark, 'tune_suspicion_rules')}/scored_airings",
    )
    return rules.setting_effects(scored, viewing, devices, households)
