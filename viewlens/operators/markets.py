"""Market wealth, genre popularity per market and the exclusive allocation of genres to the richest markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.codes import household_number, lenient_income
from viewlens.functions.tokens import genre_tokens
from viewlens.operators.audience import device_households, viewed_programs
from viewlens.operators.cleaning import HOUSEHOLD_AUDIENCE_COLUMNS
from viewlens.operators.measures import top_k

# Market name of households that could not be placed.
UNKNOWN_MARKET = "Unknown"


def _placed(dma: str = "dma"):
    return F.col(dma).isNotNull() & (F.col(dma) != F.lit(UNKNOWN_MARKET))


def market_wealth(devices: DataFrame, households: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` richest markets: dma, avg_net_worth, avg_income, wealth_score, rank.

    wealth_score = avg(net_worth) / max(net_worth) + avg(income) / max(income), with lenient income. Means run
    over distinct (household, market) pairs joined to every distinct household row; maxima run over all household
    rows and are scalar subqueries. No rows when a maximum is NULL or 0.
    """
    maxima = households.agg(
        F.struct(F.max("net_worth").alias("net_worth"), F.max(lenient_income("income")).alias("income"))
    ).scalar()
    max_net_worth = maxima["net_worth"]
    max_income = maxima["income"]
    pairs = (
        devices.where(_placed())
        .select(F.col("household_id").alias("device_household"), "dma")
        .distinct()
    )
    homes = (
        households.select(*HOUSEHOLD_AUDIENCE_COLUMNS)
        .distinct()
        .select(
            household_number("household_id").alias("household_number"),
            "net_worth",
            lenient_income("income").alias("income_lenient"),
        )
    )
    usable = (
        max_net_worth.isNotNull() & (max_net_worth != 0) & max_income.isNotNull() & (max_income != 0)
    )
    per_market = (
        pairs.join(homes, F.col("device_household") == F.col("household_number"), "inner")
        .groupBy("dma")
        .agg(F.avg("net_worth").alias("avg_net_worth"), F.avg("income_lenient").alias("avg_income"))
        .where(usable)
        .withColumn(
            "wealth_score",
            F.try_divide(F.col("avg_net_worth"), max_net_worth.cast("double"))
            + F.try_divide(F.col("avg_income"), max_income.cast("double")),
        )
    )
    order = [F.col("wealth_score").desc_nulls_last(), F.col("dma").asc()]
    return top_k(per_market, order, k).select("dma", "avg_net_worth", "avg_income", "wealth_score", "rank")


def genre_popularity(
    viewing: DataFrame,
    devices: DataFrame,
    airings: DataFrame,
    markets: DataFrame | None = None,
    views: DataFrame | None = None,
) -> DataFrame:
    """Per (dma, trimmed genre): how many (viewing pair, genre row, market row) combinations share device and program.

    A program with two titles counts twice; a device counts in every market of its household. The count is a
    sum of products: genre rows are counted per (program, genre) and market rows per (device, market) first, and
    viewing pairs are folded to (program, market) before genres are attached, so no step materialises the
    combinations themselves. ``markets`` (a small table with a ``dma`` column) restricts the markets counted.
    ``views`` are the stored ``household_views`` of the same viewing and devices, if there are any.
    """
    genre_rows = (
        airings.select("prog_code", "title", "genre")
        .distinct()
        .select("prog_code", F.explode(genre_tokens("genre", clean=True)).alias("genre"))
        .groupBy("prog_code", "genre")
        .agg(F.count(F.lit(1)).alias("genre_rows"))
    )
    home_markets = devices.select("household_id", "dma").where(_placed()).distinct()
    if markets is not None:
        home_markets = home_markets.join(F.broadcast(markets.select("dma")), "dma", "left_semi")
    if views is None:
        market_rows = (
            device_households(devices)
            .join(home_markets, "household_id", "inner")
            .groupBy("device_id", "dma")
            .agg(F.count(F.lit(1)).alias("market_rows"))
        )
        watched = viewed_programs(viewing).join(market_rows, "device_id", "inner")
    else:
        watched = views.join(home_markets, "household_id", "inner").withColumnRenamed("watching_devices", "market_rows")
    program_markets = watched.groupBy("prog_code", "dma").agg(F.sum("market_rows").alias("market_rows"))
    return (
        program_markets.join(genre_rows, "prog_code", "inner")
        .groupBy("dma", "genre")
        .agg(F.sum(F.col("market_rows") * F.col("genre_rows")).alias("popularity"))
    )


def allocate_genres(wealth: DataFrame, popularity: DataFrame, quota: int = 11) -> DataFrame:
    """Richest first, each market takes its ``quota`` most popular genres not taken by a richer market.

    ``wealth`` holds few rows (dma, wealth_score, rank), ranked 1..n. A market of rank r can lose at most
    (r - 1) * quota genres to richer markets, so its best r * quota genres are enough: cutting there is exact.
    The cut lists (at most n * n * quota entries in all) are gathered into one array ordered by rank and folded
    with ``aggregate``, each step taking ``slice(array_except(candidates, taken), 1, quota)``. A market with no
    popular genres keeps an empty list.
    """
    markets = wealth.select("dma", "rank")
    by_popularity = Window.partitionBy("dma").orderBy(F.col("popularity").desc(), F.col("genre").asc())
    candidates = (
        popularity.join(F.broadcast(markets), "dma", "inner")
        .withColumn("position", F.row_number().over(by_popularity))
        .where(F.col("position") <= F.col("rank") * quota)
        .groupBy("rank")
        .agg(F.array_sort(F.collect_list(F.struct("position", "genre"))).alias("ranked"))
        .select(F.struct("rank", F.col("ranked.genre").alias("candidates")).alias("market"))
    )
    empty_genres = F.array().cast("array<string>")
    start = F.struct(
        empty_genres.alias("taken"),
        F.array().cast("array<struct<rank:int,genres:array<string>>>").alias("lists"),
    )

    def take(acc, market):
        chosen = F.slice(F.array_except(market["candidates"], acc["taken"]), 1, quota)
        return F.struct(
            F.concat(acc["taken"], chosen).alias("taken"),
            F.array_append(acc["lists"], F.struct(market["rank"].alias("rank"), chosen.alias("genres"))).alias(
                "lists"
            ),
        )

    folded = candidates.agg(
        F.aggregate(F.array_sort(F.collect_list("market")), start, take).alias("state")
    ).select(F.explode("state.lists").alias("entry"))
    allocated = folded.select(F.col("entry.rank").cast("int").alias("rank"), F.col("entry.genres").alias("genres"))
    return (
        wealth.join(allocated, "rank", "left")
        .select("dma", "wealth_score", F.coalesce("genres", empty_genres).alias("genres"), "rank")
    )
