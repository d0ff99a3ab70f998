"""The whole analysis from raw text: schedule and demographics with pipes, viewing with commas, as the data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.audience import household_views
from viewlens.plans import audience, suspicious, wealth
from viewlens.sources import load, read_dataset, read_parquet, table_path, write_table


def run(spark: SparkSession, airings: str, households: str, viewing: str, devices: str, out: str) -> DataFrame:
    """Reads the text once into typed tables under ``out``, runs the six reports on these, writes each, and returns all as
    (report, rank, item, value, genres). Viewing is reduced once to the programs of each household, for all reports.

    ``airings`` and ``households`` are text without a header and with pipes, ``viewing`` is comma text with a header, and
    ``devices`` is a Parquet table.
    """
    tables = f"{out}/tables"
    for name, path in (("airings", airings), ("households", households), ("viewing", viewing)):
        write_table(read_dataset(spark, name, path, fmt="text"), table_path(tables, name))
    write_table(read_dataset(spark, "devices", devices), table_path(tables, "devices"))

    views = household_views(load(spark, tables, "viewing"), load(spark, tables, "devices"))
    views = write_table(views, f"{out}/household_views")

    audience.run_report(spark, tables, f"{out}/audience", views=views)
    ranked = lambda name: read_parquet(spark, f"{out}/audience/{name}")
    reports = [
        ("suspicious_titles", suspicious.run(spark, tables, f"{out}/suspicious", views=views), "title", "malicious_ratio"),
        ("top_genres", ranked("top_genres"), "genre", "total_people"),
        ("top_markets", ranked("top_markets"), "dma", "device_count"),
        ("top_family_programs", ranked("top_family_programs"), "title", "family_viewers"),
        ("family_programs_overall_reach", ranked("family_programs_overall_reach"), "title", "total_viewers_all_households"),
        ("allocate_genres", wealth.run(spark, tables, f"{out}/wealth", views=views), "dma", "wealth_score"),
    ]
    stacked = None
    for report, rows, item, value in reports:
        genres = F.col("genres") if "genres" in rows.columns else F.lit(None).cast("array<string>")
        rows = rows.select(
            F.lit(report).alias("report"), F.col("rank").cast("int").alias("rank"), F.col(item).alias("item"),
            F.col(value).cast("double").alias("value"), genres.alias("genres"),
        )
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
