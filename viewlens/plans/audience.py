"""The audience jobs: genre, market and title rankings over viewing, devices, demographics and the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import audience, campaigns, recommendations
from viewlens.session import checkpoint_root, run_folder
from viewlens.sources import load, write_table


def _inputs(spark: SparkSession, folder: str):
    return (
        load(spark, folder, "viewing"),
        load(spark, folder, "devices"),
        load(spark, folder, "households"),
        load(spark, folder, "airings"),
    )


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Five genre tokens (untrimmed) reaching the most people, with their combined total."""
    return audience.top_genres(*_inputs(spark, folder), k=5, clean=False)


def top_genres_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Five trimmed, non-empty genres reaching the most people, with their combined total."""
    return audience.top_genres(*_inputs(spark, folder), k=5, clean=True)


def top_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Five markets with the most distinct devices of households with demographics."""
    return audience.top_markets(load(spark, folder, "devices"), load(spark, folder, "households"), k=5)


def market_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and people per market."""
    return audience.market_device_counts(load(spark, folder, "devices"), load(spark, folder, "households"))


def top_family_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Five titles reaching the most people in households with children."""
    return audience.top_family_programs(*_inputs(spark, folder), k=5)


def family_programs_overall_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Reach among all households of the five top family titles."""
    return audience.family_programs_overall_reach(*_inputs(spark, folder), k=5)


def title_reach(spark: SparkSession, folder: str) -> DataFrame:
    """People reached by every title."""
    return audience.title_reach(*_inputs(spark, folder))


def genre_market_reach(spark: SparkSession, folder: str) -> DataFrame:
    """People reached per market and trimmed genre."""
    return audience.genre_market_reach(*_inputs(spark, folder))


def enriched_views(spark: SparkSession, folder: str) -> DataFrame:
    """Watched programs joined to market, household and schedule."""
    return audience.enriched_views(*_inputs(spark, folder))


def program_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed genre tokens of every program with their place in the genre text."""
    return audience.program_genres(load(spark, folder, "airings"))


def device_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Every device with all markets of its household."""
    return audience.device_markets(load(spark, folder, "devices"))


def run_report(spark: SparkSession, folder: str, out: str, k: int = 5, views: DataFrame | None = None) -> DataFrame:
    """The audience job: top genres, top markets, top family titles and their overall reach, in one run.

    The distinct (household, program) pairs every ranking starts from are computed once and written, so the
    viewing table is read and reduced a single time. Each ranking is written under ``out``; the returned table
    stacks them as (report, rank, name, people, top_total). ``views`` are the stored ``household_views`` of the inputs, if
    there are any.
    """
    viewing, devices, households, airings = _inputs(spark, folder)
    watched = write_table(
        audience.household_programs(viewing, devices, audience.household_sizes(households), views), f"{out}/watched"
    )
    family_sizes = audience.household_sizes(households, children_only=True)
    family_watched = watched.drop("household_size").join(family_sizes, "household_number", "inner")
    genres = write_table(audience.ranked_genres(audience.reach_by_genre(watched, airings), k), f"{out}/top_genres")
    markets = write_table(audience.top_markets(devices, households, k=k), f"{out}/top_markets")
    family = write_table(
        audience.ranked_family_titles(audience.reach_by_title(family_watched, airings, "family_viewers"), k),
        f"{out}/top_family_programs",
    )
    overall = write_table(audience.overall_reach_of(family, watched, airings), f"{out}/family_programs_overall_reach")

    def stacked(df: DataFrame, report: str, name: str, people: str) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.col("rank").cast("int").alias("rank"),
            F.col(name).alias("name"),
            F.col(people).cast("bigint").alias("people"),
            F.col("top_total").cast("bigint").alias("top_total"),
        )

    return (
        stacked(genres, "top_genres", "genre", "total_people")
        .unionByName(stacked(markets, "top_markets", "dma", "total_people"))
        .unionByName(stacked(family, "top_family_programs", "title", "family_viewers"))
        .unionByName(stacked(overall, "family_programs_overall_reach", "title", "total_viewers_all_households"))
    )


def audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top genres, markets and family titles with the titles' overall reach, written in one run."""
    return run_report(spark, folder, run_folder(spark, "audience_report"))


def title_set_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Five titles that together reach the most people, each chosen for those that the ones before it do not reach."""
    watched = campaigns.title_households(*_inputs(spark, folder))
    return campaigns.title_set_reach(watched, run_folder(spark, "title_set_reach"), k=5)


def programs_watched_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of programs that many of the same households watched."""
    checkpoint_root(spark)
    return campaigns.programs_watched_together(load(spark, folder, "viewing"), load(spark, folder, "devices"))


def recommend_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Seven stations for every household that it has never watched, but households with similar viewing do."""
    return recommendations.recommend_stations(load(spark, folder, "station_views"), run_folder(spark, "recommend_stations"))
