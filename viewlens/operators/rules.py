"""Suspicious-broadcast rules, the airing score and the per-title report.

Seven rules judge each distinct airing. Three judge the airing alone (duration above the schedule's average, a
listed genre, listed title words); one judges all airings of the program (a start or end on Friday the 13th); three
judge the program by who watched it (a vehicle owner, a close-age couple, a low-income household with many
devices).

Whole-table thresholds (average duration, average income) are scalar subqueries: Spark computes each once, as a
partial and a final aggregate, and inlines the value; nothing is collected by the caller and nothing is
cross-joined.

The three audience rules share one pass over viewing. Household flags are computed on households (small next to
viewing), spread to devices, and only flagged devices are joined with the distinct (device, program) pairs of
viewing; the per-program ``bool_or`` runs as a partial aggregate before its shuffle, so a hot program collapses
on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.codes import household_number, lenient_income, strict_income
from viewlens.functions.schedule import airing_end, airing_start, touches_friday_13th
from viewlens.functions.tokens import (
    LISTED_GENRES,
    LISTED_WORDS,
    distinct_matches,
    genre_tokens,
    has_any,
    title_words,
)
from viewlens.operators.audience import device_links, viewed_programs
from viewlens.operators.cleaning import AIRING_COLUMNS, clean_devices, distinct_airings
from viewlens.operators.measures import top_k

# Vehicle make code of the owner rule.
OWNER_MAKE = "91"

# Audience rules by name, in score order.
AUDIENCE_RULES = ("vehicle_owner", "close_age_pair", "low_income_many_devices")


def average_duration(airings: DataFrame) -> Column:
    """Mean duration over distinct airings, as a scalar subquery."""
    return _mean_duration(distinct_airings(airings))


def _mean_duration(distinct: DataFrame) -> Column:
    return distinct.agg(F.avg("duration")).scalar()


def average_income(households: DataFrame) -> Column:
    """Mean strict income over distinct household rows, as a scalar subquery.

    Rows are told apart by a 256-bit hash, so their many columns don't travel. The text hashed leaves out missing values
    but names all others, which keeps NULL and empty text apart.
    """
    row = F.sha2(F.to_json(F.struct("*")), 256)
    return households.select(row.alias("row"), "income").distinct().agg(F.avg(strict_income("income"))).scalar()


def reference_averages(airings: DataFrame, households: DataFrame) -> DataFrame:
    """One row: avg_duration, avg_income, max_net_worth, max_income (lenient)."""
    return households.agg(
        F.max("net_worth").alias("max_net_worth"),
        F.max(lenient_income("income")).alias("max_income"),
    ).select(
        average_duration(airings).alias("avg_duration"),
        average_income(households).alias("avg_income"),
        "max_net_worth",
        "max_income",
    )


def longer_than_average(airings: DataFrame) -> DataFrame:
    """Distinct airings with longer_than_average: duration strictly above the mean, NULL for NULL duration."""
    return distinct_airings(airings).withColumn(
        "longer_than_average", F.col("duration").cast("double") > average_duration(airings)
    )


def has_listed_genre(airings: DataFrame, genres: Sequence[str] = LISTED_GENRES) -> DataFrame:
    """Distinct airings with has_listed_genre: a trimmed genre token equals a listed genre exactly."""
    return distinct_airings(airings).withColumn(
        "has_listed_genre", has_any(F.transform(genre_tokens("genre"), lambda x: F.trim(x)), tuple(genres))
    )


def has_listed_words(
    airings: DataFrame, words: Sequence[str] = LISTED_WORDS, at_least: int = 2
) -> DataFrame:
    """Distinct airings with has_listed_words: the title holds ``at_least`` different listed words."""
    return distinct_airings(airings).withColumn(
        "has_listed_words", distinct_matches(title_words("title"), tuple(words)) >= at_least
    )


def aired_on_friday_13th(airings: DataFrame) -> DataFrame:
    """(prog_code, flag): some airing starts on a Friday the 13th, or starts on another day and ends on one."""
    return _friday_flags(distinct_airings(airings))


def _friday_flags(distinct: DataFrame) -> DataFrame:
    start = airing_start("air_date", "air_time")
    return (
        distinct.where(F.col("prog_code").isNotNull())
        .select("prog_code", touches_friday_13th(start, airing_end(start, "duration")).alias("flag"))
        .groupBy("prog_code")
        .agg(F.bool_or("flag").alias("flag"))
    )


def household_device_counts(devices: DataFrame) -> DataFrame:
    """Per household: device rows (distinct device, market, household, zip) and distinct devices."""
    return (
        clean_devices(devices)
        .where(F.col("household_id").isNotNull())
        .groupBy("household_id")
        .agg(
            F.count(F.lit(1)).alias("device_rows"),
            F.count_distinct("device_id").alias("distinct_devices"),
        )
    )


def household_flags(
    households: DataFrame,
    devices: DataFrame,
    rules: Sequence[str] = AUDIENCE_RULES,
    make: str = OWNER_MAKE,
    adults: int = 2,
    max_gap: int = 6,
    more_than: int = 3,
    distinct_devices: bool = False,
) -> DataFrame:
    """Households that meet at least one of the audience ``rules``: (household_number, one flag per rule)."""
    rows = households.select(
        household_number("household_id").alias("household_number"),
        "vehicle_make",
        "num_adults",
        "age_individual",
        "age_2",
        strict_income("income").alias("income_numeric"),
    ).where(F.col("household_number").isNotNull())
    if "low_income_many_devices" in rules:
        counts = household_device_counts(devices).select(
            F.col("household_id").alias("household_number"),
            F.col("distinct_devices" if distinct_devices else "device_rows").alias("device_count"),
        )
        rows = rows.join(counts, "household_number", "left")
    tests = {
        "vehicle_owner": F.col("vehicle_make") == F.lit(make),
        "close_age_pair": (F.col("num_adults") == adults)
        & (F.abs(F.col("age_individual") - F.col("age_2")) <= max_gap),
        "low_income_many_devices": (F.col("device_count") > more_than)
        & (F.col("income_numeric") < average_income(households)),
    }
    flags = [F.coalesce(F.bool_or(tests[r]), F.lit(False)).alias(r) for r in rules]
    per_household = rows.groupBy("household_number").agg(*flags)
    any_flag = F.lit(False)
    for r in rules:
        any_flag = any_flag | F.col(r)
    return per_household.where(any_flag)


def program_audience_flags(
    viewing: DataFrame,
    devices: DataFrame,
    households: DataFrame,
    rules: Sequence[str] = AUDIENCE_RULES,
    views: DataFrame | None = None,
    **params,
) -> DataFrame:
    """Programs watched by a device of a flagged household: (prog_code, one flag per rule); unflagged absent.

    ``views`` are the stored ``household_views`` of the same viewing and devices, if there are any.
    """
    flagged = household_flags(households, devices, rules=rules, **params)
    if views is None:
        return _watched_flags(viewing, devices, flagged, rules)
    watched = views.join(flagged, F.col("household_id") == F.col("household_number"), "inner")
    return watched.groupBy("prog_code").agg(*[F.bool_or(r).alias(r) for r in rules])


def _watched_flags(viewing: DataFrame, devices: DataFrame, flagged: DataFrame, rules: Sequence[str]) -> DataFrame:
    device_flags = (
        device_links(devices)
        .join(flagged, F.col("household_id") == F.col("household_number"), "inner")
        .groupBy("device_id")
        .agg(*[F.bool_or(r).alias(r) for r in rules])
    )
    return (
        viewed_programs(viewing)
        .join(device_flags, "device_id", "inner")
        .groupBy("prog_code")
        .agg(*[F.bool_or(r).alias(r) for r in rules])
    )


def _programs(airings: DataFrame) -> DataFrame:
    return airings.select("prog_code").where(F.col("prog_code").isNotNull()).distinct()


def watched_by(
    rule: str, airings: DataFrame, viewing: DataFrame, devices: DataFrame, households: DataFrame, **params
) -> DataFrame:
    """(prog_code, flag) for every program of the schedule under one audience rule; never NULL."""
    flags = program_audience_flags(viewing, devices, households, rules=(rule,), **params)
    return (
        _programs(airings)
        .join(flags, "prog_code", "left")
        .select("prog_code", F.coalesce(F.col(rule), F.lit(False)).alias("flag"))
    )


def score_airings(
    airings: DataFrame,
    viewing: DataFrame,
    devices: DataFrame,
    households: DataFrame,
    at_least: int = 4,
    genres: Sequence[str] = LISTED_GENRES,
    words: Sequence[str] = LISTED_WORDS,
    views: DataFrame | None = None,
    **audience_settings,
) -> DataFrame:
    """Every distinct airing with its seven rule flags, the number met and whether it is malicious.

    num_true is NULL when a flag is NULL (only a NULL duration does that); is_malicious is num_true >= at_least.
    ``audience_settings`` are those of ``household_flags``: make, adults, max_gap, more_than and distinct_devices.
    ``views`` are the stored ``household_views`` of the same viewing and devices, if there are any.
    """
    # The base rows, the mean duration and the Friday flags all start from the same distinct airings, so Spark
    # de-duplicates the schedule once and reuses that exchange.
    base = distinct_airings(airings)
    audience = program_audience_flags(viewing, devices, households, views=views, **audience_settings)
    friday = _friday_flags(base).withColumnRenamed("flag", "cond4")
    tokens = F.transform(genre_tokens("genre"), lambda x: F.trim(x))
    scored = (
        base.join(audience, "prog_code", "left")
        .join(friday, "prog_code", "left")
        .select(
            *AIRING_COLUMNS,
            (F.col("duration").cast("double") > _mean_duration(base)).alias("cond1"),
            F.coalesce(F.col("vehicle_owner"), F.lit(False)).alias("cond2"),
            F.coalesce(F.col("close_age_pair"), F.lit(False)).alias("cond3"),
            F.coalesce(F.col("cond4"), F.lit(False)).alias("cond4"),
            F.coalesce(F.col("low_income_many_devices"), F.lit(False)).alias("cond5"),
            has_any(tokens, tuple(genres)).alias("cond6"),
            (distinct_matches(title_words("title"), tuple(words)) >= 2).alias("cond7"),
        )
    )
    num_true = None
    for i in range(1, 8):
        term = F.col(f"cond{i}").cast("int")
        num_true = term if num_true is None else num_true + term
    return scored.withColumn("num_true", num_true).withColumn("is_malicious", F.col("num_true") >= at_least)


def changed_audience_flags(
    viewing: DataFrame, devices: DataFrame, households: DataFrame, changes: dict[str, tuple[str, dict]]
) -> DataFrame:
    """(prog_code, one flag per change), where a change names an audience rule and the settings it is judged by.

    All changes share one pass over viewing; programs without any flag are absent.
    """
    flagged = None
    for name, (rule, settings) in changes.items():
        one = household_flags(households, devices, rules=(rule,), **settings).withColumnRenamed(rule, name)
        flagged = one if flagged is None else flagged.unionByName(one, allowMissingColumns=True)
    return _watched_flags(viewing, devices, flagged, tuple(changes))


def setting_effects(
    scored: DataFrame,
    viewing: DataFrame,
    devices: DataFrame,
    households: DataFrame,
    at_least: int = 4,
    above: float = 0.4,
) -> DataFrame:
    """Malicious airings and suspicious titles when one setting of the rules changes: a row per (setting, value).

    ``scored`` holds the stored airings with their flags under the usual settings, in the row ('none', '').
    """
    audience = {
        ("vehicle_make", "90"): ("cond2", "vehicle_owner", {"make": "90"}),
        ("max_age_gap", "3"): ("cond3", "close_age_pair", {"max_gap": 3}),
        ("max_age_gap", "10"): ("cond3", "close_age_pair", {"max_gap": 10}),
        ("devices_above", "2"): ("cond5", "low_income_many_devices", {"more_than": 2}),
        ("devices_above", "5"): ("cond5", "low_income_many_devices", {"more_than": 5}),
    }
    changes = {"_".join(key): (rule, settings) for key, (_, rule, settings) in audience.items()}
    flags = changed_audience_flags(viewing, devices, households, changes)
    rows = scored.join(flags, "prog_code", "left")

    tokens = F.transform(genre_tokens("genre"), lambda x: F.trim(x))
    others = lambda listed, left_out: tuple(x for x in listed if x != left_out)
    replaced = {key: (cond, F.coalesce(F.col("_".join(key)), F.lit(False))) for key, (cond, _, _) in audience.items()}
    for genre in LISTED_GENRES:
        replaced["without_genre", genre] = ("cond6", has_any(tokens, others(LISTED_GENRES, genre)))
    for word in LISTED_WORDS:
        matches = distinct_matches(title_words("title"), others(LISTED_WORDS, word))
        replaced["without_word", word] = ("cond7", matches >= 2)

    malicious = {("none", ""): F.col("num_true") >= at_least}
    for value in (3, 5):
        malicious["at_least", str(value)] = F.col("num_true") >= value
    for key, (cond, flag) in replaced.items():
        malicious[key] = F.col("num_true") - F.col(cond).cast("int") + flag.cast("int") >= at_least

    titles = rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("airings"), *[F.count_if(x).alias(f"n{i}") for i, x in enumerate(malicious.values())]
    )
    totals = [
        F.struct(
            F.lit(setting).alias("setting"),
            F.lit(value).alias("value"),
            F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("malicious_airings"),
            F.count_if(F.col(f"n{i}").cast("double") / F.col("airings") > above).alias("suspicious_titles"),
        )
        for i, (setting, value) in enumerate(malicious)
    ]
    return titles.agg(F.array(*totals).alias("rows")).select(F.inline("rows"))


def title_ratios(scored: DataFrame) -> DataFrame:
    """Per title (NULL is one group): airings, malicious airings and their ratio."""
    return (
        scored.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("total_broadcasts"),
            F.count_if(F.col("is_malicious")).alias("malicious_broadcasts"),
        )
        .withColumn(
            "malicious_ratio", F.col("malicious_broadcasts").cast("double") / F.col("total_broadcasts")
        )
    )


def suspicious_titles(scored: DataFrame, above: float = 0.4, k: int = 20) -> DataFrame:
    """Titles whose malicious ratio is strictly above ``above``: the first ``k`` and how many qualify."""
    qualifying = title_ratios(scored).where(F.col("malicious_ratio") > above)
    order = [F.col("malicious_ratio").desc(), F.col("title").asc_nulls_last()]
    return top_k(qualifying, order, k).select(
        "title",
        "total_broadcasts",
        "malicious_broadcasts",
        "malicious_ratio",
        "rank",
        qualifying.agg(F.count(F.lit(1))).scalar().alias("titles_above"),
    )


def suspicious_viewing_by_market(scored: DataFrame, viewing: DataFrame, devices: DataFrame) -> DataFrame:
    """Per market: distinct (device, program) viewing pairs of its devices, those whose program has a malicious
    airing, and their share.

    Malicious programs are a distinct set joined once; viewing is reduced to distinct pairs before it meets the
    device markets, and a device listed in two markets counts in both.
    """
    malicious = scored.where(F.col("is_malicious")).select("prog_code").distinct().withColumn("flagged", F.lit(True))
    markets = devices.select("device_id", "dma").where(F.col("dma").isNotNull()).distinct()
    pairs = viewed_programs(viewing).join(markets, "device_id", "inner").join(malicious, "prog_code", "left")
    return (
        pairs.groupBy("dma")
        .agg(
            F.count(F.lit(1)).alias("viewing_pairs"),
            F.count_if(F.coalesce(F.col("flagged"), F.lit(False))).alias("suspicious_pairs"),
        )
        .withColumn("suspicious_share", F.col("suspicious_pairs").cast("double") / F.col("viewing_pairs"))
    )
