"""Runs one job from the command line: ``python -m viewlens JOB FOLDER [--rows N]``.

``FOLDER`` holds the inputs as Parquet tables. Jobs that keep their output write it under the session's
``spark.checkpoint.dir``; the first rows of the result are printed. With ``spark-submit``, pass this file and the
same arguments.
"""

from __future__ import annotations

import argparse
import sys

from viewlens.plans import audience, ingest, ratings, segmentation, streams, suspicious, wealth

JOBS = {
    "suspicious_titles": suspicious.suspicious_titles,
    "score_airings": suspicious.score_airings,
    "suspicious_viewing_by_market": suspicious.suspicious_viewing_by_market,
    "tune_suspicion_rules": suspicious.tune_suspicion_rules,
    "audience_report": audience.audience_report,
    "title_set_reach": audience.title_set_reach,
    "programs_watched_together": audience.programs_watched_together,
    "recommend_stations": audience.recommend_stations,
    "broadcast_audience": ratings.broadcast_audience,
    "station_viewing_time": ratings.station_viewing_time,
    "audience_flow": ratings.audience_flow,
    "rolling_station_devices": ratings.rolling_station_devices,
    "station_overlap": ratings.station_overlap,
    "top_genres": audience.top_genres,
    "top_markets": audience.top_markets,
    "top_family_programs": audience.top_family_programs,
    "family_programs_overall_reach": audience.family_programs_overall_reach,
    "market_wealth": wealth.market_wealth,
    "allocate_genres": wealth.allocate_genres,
    "household_segmentation": segmentation.household_segmentation,
    "segment_profiles": segmentation.segment_profiles,
    "fitted_segment_profiles": segmentation.fitted_segment_profiles,
    "choose_segment_count": segmentation.choose_segment_count,
    "weekly_station_lift": segmentation.weekly_station_lift,
    "streaming_station_lift": streams.streaming_station_lift,
    "live_segment_stations": streams.live_segment_stations,
    "live_tuned_devices": streams.live_tuned_devices,
    "load_airings": ingest.load_airings,
    "load_households": ingest.load_households,
    "load_devices": ingest.load_devices,
    "load_profiles": ingest.load_profiles,
    "dataset_profile": ingest.dataset_profile,
    "orphan_report": ingest.orphan_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewlens", description="Run one audience-analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the inputs as Parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)

    from viewlens.session import build_session

    spark = build_session(app_name=f"viewlens-{args.job}")
    JOBS[args.job](spark, args.folder).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
