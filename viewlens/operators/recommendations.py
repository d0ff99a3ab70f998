"""Stations that a household has never watched, but that households with similar viewing do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.cleaning import complete_rows
from viewlens.operators.measures import top_per_group
from viewlens.sources import write_table

# Households whose scores are held at once.
SLICE = 1000
# Scores this close may be equal once rounded to 9 places, and then the station decides.
ROUNDING = 2e-9


def watched_stations(station_views: DataFrame) -> DataFrame:
    """Distinct (household_id, station_num) of the events without a missing value."""
    return complete_rows(station_views).select("household_id", "station_num").distinct()


def station_likeness(watched: DataFrame) -> DataFrame:
    """(station_num, other, likeness): the households that watched both, divided by the square root of (those that
    watched the one * those that watched the other). A station's likeness to itself is 1.

    A household adds at most one pair for every two stations of the line-up, however much it watches.
    """
    both = watched.join(watched.withColumnRenamed("station_num", "other"), "household_id")
    both = both.groupBy("station_num", "other").agg(F.count(F.lit(1)).cast("double").alias("homes"))
    own = both.where(F.col("station_num") == F.col("other"))
    own, others = (own.select(F.col("other").alias(k), F.col("homes").alias(n)) for k, n in (("station_num", "own"), ("other", "others")))
    likeness = F.col("homes") / F.sqrt(F.col("own") * F.col("others"))
    return both.join(own, "station_num").join(others, "other").select("station_num", "other", likeness.alias("likeness"))


def _likely_stations(watched: DataFrame, likeness: DataFrame, n: int) -> DataFrame:
    """(household_id, station_num, score) of each household's ``n`` best unwatched stations, and all that nearly equal them.

    The households of a slice are rows of a matrix, with 1 for each watched station. Its product with the matrix of likeness
    holds all their scores, so no row is made for each pair of a household's station and any other.
    """
    pairs = likeness.toPandas()
    stations = np.unique(pairs["station_num"].to_numpy())
    place = lambda values: np.searchsorted(stations, values)
    matrix = np.zeros((len(stations), len(stations)))
    matrix[place(pairs["station_num"]), place(pairs["other"])] = pairs["likeness"]
    shared = watched.sparkSession.sparkContext.broadcast((stations, matrix))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stations, matrix = shared.value
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                homes = batch["household_id"].to_numpy()[first : first + SLICE]
                seen = batch["stations"].iloc[first : first + SLICE]
                known = np.zeros((len(homes), len(stations)))
                known[np.repeat(np.arange(len(homes)), seen.map(len)), np.searchsorted(stations, np.concatenate(seen.to_list()))] = 1
                scores = np.where(known > 0, 0, known @ matrix)
                last = max(0, len(stations) - n)
                least = np.partition(scores, last, axis=1)[:, last, None] - ROUNDING
                home, station = np.nonzero((scores > 0) & (scores >= least))
                yield pd.DataFrame(
                    {"household_id": homes[home], "station_num": stations[station], "score": scores[home, station]}
                )

    homes = watched.groupBy("household_id").agg(F.collect_list("station_num").alias("stations"))
    return homes.mapInPandas(run, "household_id bigint, station_num int, score double")


def recommend_stations(station_views: DataFrame, out: str, n: int = 7, broadcast_rows: int = 2_000_000) -> DataFrame:
    """(household_id, rank, station_num, score): up to ``n`` unwatched stations most like those that a household watched.

    The likeness of all stations is written under ``out`` first. Up to ``broadcast_rows`` pairs of stations (about 1,400
    stations) go to every task as a matrix; more are shuffled by station.
    """
    watched = watched_stations(station_views)
    likeness = write_table(station_likeness(watched), f"{out}/likeness")
    if 0 < likeness.count() <= broadcast_rows:
        scores = _likely_stations(watched, likeness, n).withColumn("score", F.round("score", 9))
    else:
        # The join makes a row for each pair of a household's station and any other, so partitions that look small must not
        # be merged before it: a given number keeps them apart.
        parts = int(watched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        scores = watched.repartition(parts, "household_id").join(likeness, "station_num").groupBy("household_id", "other").agg(
            F.round(F.sum("likeness"), 9).alias("score"), F.bool_or(F.col("station_num") == F.col("other")).alias("known")
        )
        scores = scores.where(~F.col("known")).withColumnRenamed("other", "station_num")
    best = top_per_group(scores.where("score > 0"), ["household_id"], [F.col("score").desc(), F.col("station_num")], n)
    return best.select("household_id", "rank", "station_num", "score")
