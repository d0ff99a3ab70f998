"""Audience rankings against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest
from viewlens import schemas
from viewlens.operators import markets, rules
from viewlens.operators.audience import household_programs, household_sizes, household_views
from viewlens.plans import audience, reference_sql
from viewlens.sources import load

QUERIES = {
    "top_genres": audience.top_genres,
    "top_genres_clean": audience.top_genres_clean,
    "top_markets": audience.top_markets,
    "market_device_counts": audience.market_device_counts,
    "title_reach": audience.title_reach,
    "top_family_programs": audience.top_family_programs,
    "family_programs_overall_reach": audience.family_programs_overall_reach,
    "genre_market_reach": audience.genre_market_reach,
    "enriched_views": audience.enriched_views,
    "program_genres": audience.program_genres,
    "device_markets": audience.device_markets,
}


def test_audience_report_agrees_with_the_single_rankings(spark, odd_dir):
    report = {(r.report, r.rank): (r.name, r.people, r.top_total) for r in audience.audience_report(spark, odd_dir).collect()}
    singles = {
        "top_genres": (audience.top_genres, "genre", "total_people"),
        "top_markets": (audience.top_markets, "dma", "total_people"),
        "top_family_programs": (audience.top_family_programs, "title", "family_viewers"),
        "family_programs_overall_reach": (
            audience.family_programs_overall_reach, "title", "total_viewers_all_households"
        ),
    }
    expected = {}
    for name, (query, key, people) in singles.items():
        for r in query(spark, odd_dir).collect():
            expected[(name, r["rank"])] = (r[key], r[people], r["top_total"])
    assert report == expected


def test_stored_household_views_replace_viewing(spark):
    def table(name, *rows):
        schema = schemas.DATASETS[name]
        return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)

    seen = [("d1", "p1"), ("d1", "p1"), ("d2", "p1"), ("d2", "p2"), ("d3", "p2"), ("d4", "p3"), ("d5", None), (None, "p1")]
    viewing = table("viewing", *[{"device_id": d, "prog_code": p} for d, p in seen])
    # d2 belongs to two households, household 1 to two markets, and household 3 has no demographics.
    places = [("d1", 1, "A"), ("d1", 1, "A"), ("d2", 1, "B"), ("d2", 2, "B"), ("d3", 2, "B"), ("d4", 3, "A"), ("d5", None, "A")]
    devices = table("devices", *[{"device_id": d, "household_id": h, "dma": m} for d, h, m in places])
    households = table(
        "households",
        {"household_id": "001", "household_size": 2, "vehicle_make": "91", "income": "5"},
        {"household_id": "002", "household_size": 3, "num_adults": 2, "age_individual": 40, "age_2": 44, "income": "7"},
        {"household_id": "x", "household_size": 9, "vehicle_make": "91"},
    )
    titles = [("p1", "One", "News,Drama"), ("p1", "Other", "News"), ("p2", "Two", "Drama"), ("p3", "Three", "News"), ("p4", "Four", None)]
    airings = table("airings", *[{"prog_code": p, "title": t, "genre": g, "duration": 30.0} for p, t, g in titles])

    views, unread, sizes = household_views(viewing, devices), viewing.limit(0), household_sizes(households)
    pairs = [
        (household_programs(viewing, devices, sizes), household_programs(unread, devices, sizes, views)),
        (rules.score_airings(airings, viewing, devices, households), rules.score_airings(airings, unread, devices, households, views=views)),
        (markets.genre_popularity(viewing, devices, airings), markets.genre_popularity(unread, devices, airings, views=views)),
    ]
    for want, got in pairs:
        want, got = sorted(map(str, want.collect())), sorted(map(str, got.collect()))
        assert want and got == want
