"""The table of changed settings against scoring all airings anew under each of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewlens.functions.tokens import LISTED_GENRES, LISTED_WORDS
from viewlens.operators import rules
from viewlens.plans import suspicious
from viewlens.sources import load

CHANGES = {
    ("none", ""): {},
    ("vehicle_make", "90"): {"make": "90"},
    ("max_age_gap", "3"): {"max_gap": 3},
    ("max_age_gap", "10"): {"max_gap": 10},
    ("devices_above", "2"): {"more_than": 2},
    ("devices_above", "5"): {"more_than": 5},
    ("at_least", "3"): {"at_least": 3},
    ("at_least", "5"): {"at_least": 5},
    ("without_genre", LISTED_GENRES[0]): {"genres": LISTED_GENRES[1:]},
    ("without_word", LISTED_WORDS[0]): {"words": LISTED_WORDS[1:]},
}


@pytest.fixture(scope="module")
def effects(spark, small_dir):
    rows = suspicious.tune_suspicion_rules(spark, small_dir).collect()
    assert len(rows) == 8 + len(LISTED_GENRES) + len(LISTED_WORDS)
    return {(r.setting, r.value): (r.malicious_airings, r.suspicious_titles) for r in rows}


@pytest.mark.parametrize("change", CHANGES)
def test_each_setting(spark, small_dir, effects, change):
    tables = [load(spark, small_dir, name) for name in ("airings", "viewing", "devices", "households")]
    titles = rules.title_ratios(rules.score_airings(*tables, **CHANGES[change]))
    expected = titles.agg(F.sum("malicious_broadcasts"), F.count_if(F.col("malicious_ratio") > 0.4)).first()
    assert effects[change] == tuple(expected)


def test_no_airings(spark, small_dir):
    airings, viewing, devices, households = (
        load(spark, small_dir, name) for name in ("airings", "viewing", "devices", "households")
    )
    scored = rules.score_airings(airings.limit(0), viewing, devices, households)
    rows = rules.setting_effects(scored, viewing, devices, households).collect()
    assert len(rows) == 18 and all((r.malicious_airings, r.suspicious_titles) == (0, 0) for r in rows)
