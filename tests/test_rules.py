"""Suspicion rules, scoring and the title report against their reference SQL."""

from __future__ import annotations

import pytest
from viewlens import schemas
from viewlens.operators import rules
from viewlens.plans import reference_sql, suspicious
from viewlens.sources import load

QUERIES = {
    "longer_than_average": suspicious.longer_than_average,
    "has_listed_genre": suspicious.has_listed_genre,
    "has_listed_words": suspicious.has_listed_words,
    "aired_on_friday_13th": suspicious.aired_on_friday_13th,
    "watched_by_vehicle_owner": suspicious.watched_by_vehicle_owner,
    "watched_by_close_age_pair": suspicious.watched_by_close_age_pair,
    "watched_by_low_income_many_devices": suspicious.watched_by_low_income_many_devices,
    "score_airings": suspicious.score_airings,
    "suspicious_titles": suspicious.suspicious_titles,
    "reference_averages": suspicious.reference_averages,
    "household_device_counts": suspicious.household_device_counts,
    "decode_income": suspicious.decode_income,
    "normalize_household_ids": suspicious.normalize_household_ids,
    "suspicious_viewing_by_market": suspicious.suspicious_viewing_by_market,
}


def test_suspicious_job_writes_the_scores_and_a_consistent_report(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    out = str(tmp_path / "suspicious")
    report = suspicious.run(spark, small_dir, out).collect()
    scored = spark.read.parquet(f"{out}/scored_airings")
    ratios = scored.groupBy("title").agg(
        (F.count_if(F.col("is_malicious")) / F.count(F.lit(1))).alias("ratio")
    )
    above = ratios.where(F.col("ratio") > 0.4).count()
    assert report and all(r.titles_above == above for r in report)
    assert len(report) == min(20, above)


def test_score_follows_changed_settings(spark, small_dir):
    inputs = [load(spark, small_dir, name) for name in ("airings", "viewing", "devices", "households")]
    changed = rules.score_airings(*inputs, make="90", genres=("Music",)).collect()
    owners = {r.prog_code: r.flag for r in rules.watched_by("vehicle_owner", *inputs, make="90").collect()}
    assert all(r.cond2 == owners[r.prog_code] for r in changed)
    music = rules.has_listed_genre(inputs[0], ("Music",)).where("has_listed_genre").count()
    assert sum(r.cond6 for r in changed) == music


def test_average_income_tells_missing_from_empty_text(spark):
    row = {f.name: None for f in schemas.HOUSEHOLDS} | {"household_id": "1", "income": "5"}
    rows = [row, row, row | {"income": "2"}, row | {"gender_individual": ""}, row | {"gender_individual": "2"}]
    households = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.HOUSEHOLDS)
    assert spark.range(1).select(rules.average_income(households)).first()[0] == (5 + 2 + 5 + 5) / 4
