"""Planning across titles: which of them together reach the most people, and which programs share their audience."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.audience import (
    device_links, household_programs, household_sizes, program_titles, viewed_programs,
)
from viewlens.sources import write_table

CHOSEN = "rank int, title string, total_viewers bigint, new_viewers bigint, combined_viewers bigint"


def title_households(viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame) -> DataFrame:
    """Distinct (title, household_number, size); a household without a size has 0 people."""
    watched = household_programs(viewing, devices, household_sizes(households)).join(program_titles(airings), "prog_code")
    return watched.select("title", "household_number", F.coalesce("household_size", F.lit(0)).alias("size")).distinct()


def title_set_reach(watched: DataFrame, out: str, k: int = 5) -> DataFrame:
    """Up to ``k`` titles, each with the most people that the ones before it do not reach.

    ``watched`` holds distinct (title, household_number, size). Each round drops the households of the chosen title, so
    that the next choice counts only new people; the rest is written under ``out``. Only chosen titles reach the driver.
    """
    spark = watched.sparkSession
    left = watched = write_table(watched, f"{out}/watched")
    chosen, combined = [], 0
    for rank in range(1, k + 1):
        reach = left.groupBy("title").agg(F.sum("size").alias("people")).where("people > 0")
        best = reach.orderBy(F.col("people").desc(), "title").first()
        if best is None:
            break
        own = watched.where(F.col("title") == F.lit(best.title))
        combined += best.people
        chosen.append((rank, best.title, own.agg(F.sum("size")).first()[0], best.people, combined))
        if rank < k:
            left = write_table(left.join(own.select("household_number"), "household_number", "left_anti"), f"{out}/left_{rank}")
    return spark.createDataFrame(chosen, CHOSEN)


def programs_watched_together(viewing: DataFrame, devices: DataFrame, least: int = 30, percent: int = 1) -> DataFrame:
    """(programs, households, lift) for every set of two or more programs that at least ``least`` households, and
    ``percent`` percent of all that watched anything, have all watched.

    Spark's FP-growth finds the sets. Programs below the limit are dropped first, since no frequent set can hold them; and
    a program that everybody watches lengthens each household's list by one, without making any pairs.
    """
    pairs = viewed_programs(viewing).join(device_links(devices), "device_id").select("household_id", "prog_code").distinct()
    pairs = pairs.checkpoint()
    everybody = pairs.select("household_id").distinct().count()
    needed = max(least, -(-percent * everybody // 100))
    single = pairs.groupBy("prog_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    lists = pairs.join(single, "prog_code", "left_semi").groupBy("household_id").agg(F.collect_list("prog_code").alias("items"))
    # The share is of the lists, which leave out households without frequent programs. Half a household less than needed
    # makes sure that rounding doesn't raise the limit.
    share = (needed - 0.5) / max(needed, lists.count())
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(lists).freqItemsets.where(F.size("items") > 1)
    sets = sets.where(F.col("freq") >= needed).select(F.array_sort("items").alias("programs"), F.col("freq").alias("households"))
    shares = sets.select("programs", "households", F.explode("programs").alias("prog_code")).join(single, "prog_code")
    chance = F.product(F.col("n") / F.lit(everybody))
    return shares.groupBy("programs", "households").agg(chance.alias("chance")).select(
        "programs", "households", (F.col("households") / F.lit(everybody) / F.col("chance")).alias("lift")
    )
