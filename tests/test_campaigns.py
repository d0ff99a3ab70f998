"""Title sets and programs watched together, against plain Python on the same rows."""

from __future__ import annotations

import itertools
import math

import pytest

from viewlens.operators import campaigns
from viewlens.plans import audience
from viewlens.sources import load


def _watched(spark, folder):
    inputs = [load(spark, folder, t) for t in ("viewing", "devices", "households", "airings")]
    return campaigns.title_households(*inputs)


def greedy(rows, k=5):
    titles, sizes = {}, {}
    for title, household, size in rows:
        titles.setdefault(title, set()).add(household)
        sizes[household] = size
    people = lambda homes: sum(sizes[h] for h in homes)
    reached, chosen = set(), []
    while len(chosen) < k and titles:
        new, title = max(((people(homes - reached), t) for t, homes in titles.items()), key=lambda x: (x[0], [-ord(c) for c in x[1]] + [1]))
        if not new:
            break
        reached |= titles[title]
        chosen.append((len(chosen) + 1, title, people(titles[title]), new, people(reached)))
    return chosen


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_titles_are_those_of_a_plain_greedy_choice(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [tuple(r) for r in _watched(spark, folder).collect()]
    assert [tuple(r) for r in audience.title_set_reach(spark, folder).orderBy("rank").collect()] == greedy(rows)


def test_ties_and_titles_that_add_nobody(spark, tmp_path):
    rows = [("b", 1, 2), ("b", 2, 1), ("a", 3, 3), ("a b", 3, 3), ("c", 2, 1), ("d", 4, 0)]
    watched = spark.createDataFrame(rows, "title string, household_number bigint, size int")
    got = campaigns.title_set_reach(watched, str(tmp_path / "a")).collect()
    assert [tuple(r) for r in got] == [(1, "a", 3, 3, 3), (2, "b", 3, 3, 6)] == greedy(rows)
    assert campaigns.title_set_reach(watched.where("false"), str(tmp_path / "b")).collect() == []


def _together(spark, rows, **limits):
    viewing = spark.createDataFrame([(f"d{h}", p) for h, p in rows], "device_id string, prog_code string")
    devices = spark.createDataFrame([(f"d{h}", h) for h in {h for h, _ in rows}], "device_id string, household_id bigint")
    return campaigns.programs_watched_together(viewing, devices, **limits).collect()


def test_sets_of_programs_equal_counting_all_sets(spark):
    programs = [f"p{i}" for i in range(7)]
    rows = [(h, p) for h in range(200) for i, p in enumerate(programs) if i == 0 or h % (i + 1) == 0] + [(500, "rare"), (0, "p1")]
    homes = {p: {h for h, q in rows if q == p} for p in programs}
    want = {}
    for n in range(2, 8):
        for chosen in itertools.combinations(programs, n):
            count = len(set.intersection(*[homes[p] for p in chosen]))
            if count >= 30:
                want[chosen] = (count, count / 201 / math.prod(len(homes[p]) / 201 for p in chosen))
    got = {tuple(r.programs): (r.households, r.lift) for r in _together(spark, rows)}
    assert got.keys() == want.keys() and len(want) > 5
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_a_share_of_all_households_is_needed(spark):
    rows = [(h, p) for h in range(400) for p in ("a", "b") if h < 40] + [(h, "a") for h in range(400)]
    assert [r.households for r in _together(spark, rows, percent=10)] == [40]
    assert _together(spark, rows, percent=11) == [] == _together(spark, rows[:20])


def test_on_stored_tables(spark, small_dir):
    assert audience.programs_watched_together(spark, small_dir).columns == ["programs", "households", "lift"]
