"""Audience operators: who watched what, and how many people that reaches.

A household watched a program when one of its devices has a viewing row with the program's code. Reach sums the
household's size once per distinct (household, item), so repeat viewing, repeated rows and several devices never
count twice.

Plan shape. Viewing is by far the largest input, so it is cut to distinct (device_id, prog_code) first (a map-side
partial aggregate collapses a hot device or program before any shuffle). Devices are attached next, giving
distinct (household, program) pairs, which are much smaller than viewing. Genres or titles join last. Every join
is an equi-join left to the planner: adaptive execution turns a side into a broadcast only after measuring it, and
splits a skewed partition (a national program watched everywhere) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.codes import household_number
from viewlens.functions.tokens import genre_tokens
from viewlens.operators.cleaning import HOUSEHOLD_AUDIENCE_COLUMNS
from viewlens.operators.measures import top_k, weighted_reach


def household_sizes(households: DataFrame, children_only: bool = False) -> DataFrame:
    """Each household number with its largest household_size.

    With ``children_only`` only rows whose presence_children is exactly ``'Y'`` count.
    """
    rows = households
    if children_only:
        rows = rows.where(F.col("presence_children") == F.lit("Y"))
    return (
        rows.select(household_number("household_id").alias("household_number"), "household_size")
        .where(F.col("household_number").isNotNull())
        .groupBy("household_number")
        .agg(F.max("household_size").alias("household_size"))
    )


def viewed_programs(viewing: DataFrame) -> DataFrame:
    """Distinct (device_id, prog_code) of viewing; repeat viewing collapses here."""
    return (
        viewing.select("device_id", "prog_code")
        .where(F.col("device_id").isNotNull() & F.col("prog_code").isNotNull())
        .distinct()
    )


def device_households(devices: DataFrame) -> DataFrame:
    """Distinct (device_id, household_id) of devices with a household."""
    return (
        devices.select("device_id", "household_id")
        .where(F.col("device_id").isNotNull() & F.col("household_id").isNotNull())
        .distinct()
    )


def device_links(devices: DataFrame) -> DataFrame:
    """(device_id, household_id) of every device row with a household, repeats kept.

    For joins whose result is collapsed by a later distinct or aggregate anyway: skipping the de-duplication here
    saves a shuffle of the device table, and a repeated device row only repeats rows that collapse later.
    """
    return devices.select("device_id", "household_id").where(
        F.col("device_id").isNotNull() & F.col("household_id").isNotNull()
    )


def household_views(viewing: DataFrame, devices: DataFrame) -> DataFrame:
    """How many devices of each household watched each program: (household_id, prog_code, watching_devices).

    A job with several reports stores this table once and hands it to them as ``views``, so that viewing is reduced and
    shuffled a single time.
    """
    return (
        viewed_programs(viewing)
        .join(device_households(devices), "device_id", "inner")
        .groupBy("household_id", "prog_code")
        .agg(F.count(F.lit(1)).alias("watching_devices"))
    )


def household_programs(
    viewing: DataFrame, devices: DataFrame, sizes: DataFrame, views: DataFrame | None = None
) -> DataFrame:
    """Distinct (household_number, household_size, prog_code) for programs watched by a household in ``sizes``.

    ``views`` are the stored ``household_views`` of the same viewing and devices, which then are not read again.
    """
    if views is not None:
        return views.join(sizes, F.col("household_id") == F.col("household_number"), "inner").select(
            "household_number", "household_size", "prog_code"
        )
    devs = device_links(devices).join(sizes, F.col("household_id") == F.col("household_number"), "inner")
    return (
        viewed_programs(viewing)
        .join(devs, "device_id", "inner")
        .select("household_number", "household_size", "prog_code")
        .distinct()
    )


def program_tokens(airings: DataFrame, clean: bool = False) -> DataFrame:
    """Distinct (prog_code, genre) with one row per genre token of each program."""
    return (
        airings.select("prog_code", F.explode(genre_tokens("genre", clean=clean)).alias("genre"))
        .distinct()
    )


def program_titles(airings: DataFrame) -> DataFrame:
    """Distinct (prog_code, title) with a title."""
    return airings.select("prog_code", "title").where(F.col("title").isNotNull()).distinct()


def reach_by_genre(watched: DataFrame, airings: DataFrame, clean: bool = False) -> DataFrame:
    """(genre, total_people) from watched (household_number, household_size, prog_code) pairs."""
    pairs = watched.join(program_tokens(airings, clean=clean), "prog_code", "inner")
    return weighted_reach(pairs, "genre", "household_number", "household_size", "total_people")


def reach_by_title(watched: DataFrame, airings: DataFrame, name: str = "total_viewers") -> DataFrame:
    """(title, ``name``) from watched (household_number, household_size, prog_code) pairs."""
    pairs = watched.join(program_titles(airings), "prog_code", "inner")
    return weighted_reach(pairs, "title", "household_number", "household_size", name)


def genre_reach(
    viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame, clean: bool = False
) -> DataFrame:
    """People reached per genre token: (genre, total_people)."""
    return reach_by_genre(household_programs(viewing, devices, household_sizes(households)), airings, clean)


def ranked_genres(reach: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres of a (genre, total_people) table with the most people, with rank and total."""
    order = [F.col("total_people").desc_nulls_last(), F.col("genre").asc_nulls_last()]
    return top_k(reach, order, k, total_of="total_people").select("genre", "total_people", "rank", "top_total")


def ranked_family_titles(reach: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` titles of a (title, family_viewers) table with the most people, with rank and total."""
    order = [F.col("family_viewers").desc_nulls_last(), F.col("title").asc_nulls_last()]
    return top_k(reach, order, k, total_of="family_viewers").select("title", "family_viewers", "rank", "top_total")


def overall_reach_of(top: DataFrame, watched: DataFrame, airings: DataFrame) -> DataFrame:
    """Reach among all households (``watched`` pairs) of the ranked titles in ``top``, with their rank and sum."""
    # The top list has at most k rows, so broadcasting it is bounded by construction.
    ranks = F.broadcast(top.select("title", "rank"))
    chosen = airings.join(ranks.select("title"), "title", "left_semi")
    reach = reach_by_title(watched, chosen, name="total_viewers_all_households")
    return ranks.join(reach, "title", "left").select(
        "title",
        "total_viewers_all_households",
        "rank",
        F.sum("total_viewers_all_households").over(Window.partitionBy()).alias("top_total"),
    )


def top_genres(
    viewing: DataFrame,
    devices: DataFrame,
    households: DataFrame,
    airings: DataFrame,
    k: int = 5,
    clean: bool = False,
) -> DataFrame:
    """The ``k`` genres reaching the most people: genre, total_people, rank, top_total.

    Raw tokens keep spaces and empty pieces (``' Music'`` and ``'Music'`` differ); ``clean`` trims them and
    drops empty ones.
    """
    return ranked_genres(genre_reach(viewing, devices, households, airings, clean=clean), k)


def title_reach(
    viewing: DataFrame,
    devices: DataFrame,
    households: DataFrame,
    airings: DataFrame,
    children_only: bool = False,
    name: str = "total_viewers",
) -> DataFrame:
    """People reached per title: (title, ``name``)."""
    watched = household_programs(viewing, devices, household_sizes(households, children_only=children_only))
    return reach_by_title(watched, airings, name)


def top_family_programs(
    viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` titles reaching the most people in households with children."""
    reach = title_reach(viewing, devices, households, airings, children_only=True, name="family_viewers")
    return ranked_family_titles(reach, k)


def family_programs_overall_reach(
    viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame, k: int = 5
) -> DataFrame:
    """Reach among all households of the ``k`` top family titles, with their family rank and the sum."""
    top = top_family_programs(viewing, devices, households, airings, k=k)
    watched = household_programs(viewing, devices, household_sizes(households))
    return overall_reach_of(top, watched, airings)


def counting_devices(devices: DataFrame, households: DataFrame) -> DataFrame:
    """Device rows whose household_id is the number of some household with demographics."""
    numbers = households.select(household_number("household_id").alias("household_number")).where(
        F.col("household_number").isNotNull()
    )
    return devices.join(numbers, F.col("household_id") == F.col("household_number"), "left_semi")


def audience_households(households: DataFrame) -> DataFrame:
    """Distinct household rows (id text, size, children, net worth, income) with their number."""
    return (
        households.select(*HOUSEHOLD_AUDIENCE_COLUMNS)
        .distinct()
        .withColumn("household_number", household_number("household_id"))
        .where(F.col("household_number").isNotNull())
    )


def market_device_counts(devices: DataFrame, households: DataFrame) -> DataFrame:
    """Per market: distinct devices of households with demographics, and the people in those households.

    People sum household_size over distinct (household, market) pairs joined to every distinct household row,
    so conflicting rows of one household all add.
    """
    counted = counting_devices(devices, households).where(F.col("dma").isNotNull())
    device_count = counted.groupBy("dma").agg(F.count_distinct("device_id").alias("device_count"))
    people = (
        counted.select(F.col("household_id").alias("device_household"), "dma")
        .distinct()
        .join(audience_households(households), F.col("device_household") == F.col("household_number"), "inner")
        .groupBy("dma")
        .agg(F.sum("household_size").alias("total_people"))
    )
    return device_count.join(people, "dma", "left").select("dma", "device_count", "total_people")


def top_markets(devices: DataFrame, households: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` markets with the most distinct devices, with their people and the sum of the ``k``."""
    counts = market_device_counts(devices, households)
    order = [F.col("device_count").desc(), F.col("dma").asc()]
    return top_k(counts, order, k, total_of="total_people").select(
        "dma", "device_count", "total_people", "rank", "top_total"
    )


def household_markets(devices: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct (household_number, dma) for households with demographics; NULL markets left out."""
    return (
        counting_devices(devices, households)
        .where(F.col("dma").isNotNull())
        .select(F.col("household_id").alias("household_number"), "dma")
        .distinct()
    )


def genre_market_reach(
    viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame
) -> DataFrame:
    """People per (market, trimmed genre) in distinct households of that market that watched the genre."""
    watched = household_programs(viewing, devices, household_sizes(households))
    genres = (
        watched.join(program_tokens(airings, clean=True), "prog_code", "inner")
        .select("household_number", "household_size", "genre")
        .distinct()
    )
    return (
        genres.join(household_markets(devices, households), "household_number", "inner")
        .groupBy("dma", "genre")
        .agg(F.sum("household_size").alias("total_people"))
    )


def enriched_views(
    viewing: DataFrame, devices: DataFrame, households: DataFrame, airings: DataFrame
) -> DataFrame:
    """Each watched program with its market, household and schedule entry; every matching combination kept."""
    views = viewing.select("device_id", "prog_code").distinct()
    devs = devices.select("device_id", "dma", F.col("household_id").alias("device_household")).distinct()
    homes = (
        households.select("household_id", "household_size", "presence_children", "net_worth", "income")
        .distinct()
        .withColumn("household_number", household_number("household_id"))
    )
    progs = airings.select("prog_code", "title", "genre").distinct()
    return (
        views.join(devs, "device_id", "inner")
        .join(homes, F.col("device_household") == F.col("household_number"), "inner")
        .join(progs, "prog_code", "inner")
        .select(
            "device_id",
            "prog_code",
            "dma",
            "household_id",
            "household_number",
            "household_size",
            "presence_children",
            "title",
            "genre",
        )
    )


def program_genres(airings: DataFrame) -> DataFrame:
    """Each program's trimmed, non-empty genre tokens with their 1-based place in the genre text."""
    pairs = airings.select("prog_code", "genre").where(F.col("genre").isNotNull()).distinct()
    return (
        pairs.select("prog_code", "genre", F.posexplode(F.split("genre", ",")).alias("pos", "piece"))
        .select(
            "prog_code",
            "genre",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.trim("piece").alias("token"),
        )
        .where(F.col("token") != F.lit(""))
    )


def device_markets(devices: DataFrame) -> DataFrame:
    """Every device with all markets of its household: distinct (device_id, dma); NULL markets left out."""
    homes = device_households(devices)
    markets = (
        devices.select("household_id", "dma")
        .where(F.col("household_id").isNotNull() & F.col("dma").isNotNull())
        .distinct()
    )
    return homes.join(markets, "household_id", "inner").select("device_id", "dma").distinct()
