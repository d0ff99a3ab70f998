"""Ingest jobs: read each input with its declared layout, clean it and write the table later jobs read.

Each ``run_*`` function takes the input location and an output folder; the ``(spark, folder)`` functions run the
job on a folder of Parquet inputs into a fresh folder under the shared checkpoint folder. Results are returned as
scans of the written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import schemas
from viewlens.functions.codes import household_number
from viewlens.operators import cleaning, profiling
from viewlens.operators.audience import counting_devices
from viewlens.session import run_folder
from viewlens.sources import load, read_dataset, read_delimited, table_path, write_delimited, write_table
from viewlens.streaming.events import parse_view_events

INPUTS = ("airings", "households", "devices", "viewing", "profiles", "station_views", "view_stream")


def run_load_airings(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Distinct airings with start, end and validity to ``out``/airings; unreadable starts also to ``out``/quarantine."""
    timed = write_table(cleaning.airing_times(read_dataset(spark, "airings", source, fmt)), f"{out}/airings")
    write_table(timed.where(~F.col("valid")), f"{out}/quarantine")
    return timed


def run_load_households(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Household rows with number and strict income, repeats collapsed, to ``out``/households."""
    return write_table(
        cleaning.clean_households(read_dataset(spark, "households", source, fmt)), f"{out}/households"
    )


def run_load_devices(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Distinct (device, market, household, zip code) rows to ``out``/devices."""
    return write_table(cleaning.clean_devices(read_dataset(spark, "devices", source)), f"{out}/devices")


def run_load_viewing(spark: SparkSession, source: str, out: str, fmt: str = "text") -> DataFrame:
    """Distinct (device, date, time, program) viewing rows to ``out``/viewing; the source is comma CSV by default."""
    return write_table(cleaning.clean_viewing(read_dataset(spark, "viewing", source, fmt)), f"{out}/viewing")


def run_load_profiles(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Complete profile rows (no missing value in any column) to ``out``/profiles."""
    return write_table(cleaning.complete_rows(read_dataset(spark, "profiles", source)), f"{out}/profiles")


def run_load_station_views(spark: SparkSession, source: str, out: str, fmt: str = "text") -> DataFrame:
    """Complete household viewing rows to ``out``/station_views; the source is comma CSV by default."""
    return write_table(
        cleaning.complete_rows(read_dataset(spark, "station_views", source, fmt)), f"{out}/station_views"
    )


def load_airings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean schedule with wall-clock start and end; unreadable starts are quarantined as well."""
    return run_load_airings(spark, table_path(folder, "airings"), run_folder(spark, "load_airings"))


def load_households(spark: SparkSession, folder: str) -> DataFrame:
    """Clean demographics with household number and decoded income."""
    return run_load_households(spark, table_path(folder, "households"), run_folder(spark, "load_households"))


def load_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Clean device map."""
    return run_load_devices(spark, table_path(folder, "devices"), run_folder(spark, "load_devices"))


def load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Complete household profiles."""
    return run_load_profiles(spark, table_path(folder, "profiles"), run_folder(spark, "load_profiles"))


def airings_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the schedule as headerless pipe-delimited text and reads it back with the declared schema."""
    out = f"{run_folder(spark, 'airings_text')}/airings"
    write_delimited(load(spark, folder, "airings"), out, sep="|", header=False)
    return read_delimited(spark, out, schemas.AIRINGS, sep="|", header=False)


def viewing_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes viewing as comma CSV with a header and reads it back, binding the declared columns by position."""
    out = f"{run_folder(spark, 'viewing_csv')}/viewing"
    write_delimited(load(spark, folder, "viewing"), out, sep=",", header=True)
    return read_delimited(spark, out, schemas.VIEWING, sep=",", header=True)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and non-missing count of every column of the seven inputs."""
    return profiling.dataset_profile({name: load(spark, folder, name) for name in INPUTS})


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every link between the inputs, the rows and keys without a partner, which joins drop silently."""
    tables = {name: load(spark, folder, name) for name in INPUTS}
    tables["view_stream"] = parse_view_events(tables["view_stream"])
    tables["households"] = tables["households"].select(household_number("household_id").alias("household_id"))
    links = [
        ("viewing", "devices", "device_id"),
        ("viewing", "airings", "prog_code"),
        ("devices", "households", "household_id"),
        ("profiles", "households", "household_id"),
        ("station_views", "profiles", "household_id"),
        ("view_stream", "profiles", "household_id"),
    ]
    reports = [
        profiling.orphans(f"{child}.{key}", tables[child].select(key), f"{parent}.{key}", tables[parent].select(key))
        for child, parent, key in links
    ]
    return reduce(DataFrame.unionByName, reports)


def approx_station_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per station over the whole viewing table."""
    return profiling.approx_distinct_counts(load(spark, folder, "viewing"), "station_num", "device_id", "devices")


def approx_market_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per market, for devices of households with demographics."""
    counted = counting_devices(load(spark, folder, "devices"), load(spark, folder, "households"))
    return profiling.approx_distinct_counts(counted, "dma", "device_id", "device_count")
