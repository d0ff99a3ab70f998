"""Plan shape: scans read only the columns a job uses, and no job plans a cartesian or nested-loop join."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from viewlens.plans import audience, ingest, segmentation, suspicious, wealth
from viewlens.operators import rules
from viewlens.sources import load

LAZY = {
    "top_genres": audience.top_genres,
    "top_markets": audience.top_markets,
    "title_reach": audience.title_reach,
    "genre_market_reach": audience.genre_market_reach,
    "family_programs_overall_reach": audience.family_programs_overall_reach,
    "watched_by_low_income_many_devices": suspicious.watched_by_low_income_many_devices,
    "reference_averages": suspicious.reference_averages,
    "market_wealth": wealth.market_wealth,
    "genre_popularity": wealth.genre_popularity,
    "dataset_profile": ingest.dataset_profile,
    "approx_market_devices": ingest.approx_market_devices,
    "scale_min_max": segmentation.scale_min_max,
    "station_share": segmentation.station_share,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_cartesian_or_nested_loop_join(spark, small_dir, name):
    text = plan_text(LAZY[name](spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_score_uses_scalar_subqueries_and_no_cross_join(spark, small_dir):
    scored = rules.score_airings(*(load(spark, small_dir, n) for n in ("airings", "viewing", "devices", "households")))
    text = plan_text(scored)
    assert "Subquery" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_viewing_scan_reads_only_device_and_program(spark, small_dir):
    text = plan_text(audience.top_genres(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    viewing = [s for s in schemas if "device_id" in s and "prog_code" in s and "title" not in s and "dma" not in s]
    assert viewing and all(s == "struct<device_id:string,prog_code:string>" for s in viewing)


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(audience.top_genres(spark, small_dir))
    assert re.search(r"PushedFilters: \[IsNotNull\(device_id\), IsNotNull\(prog_code\)\]", text)
