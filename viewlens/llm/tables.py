"""Shared steps of the corpus jobs: reading inputs, storing intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.session import run_folder
from viewlens.sources.tables import table_path, write_table

BROADCAST_ROWS = 2_000_000
BATCH_BYTES = 4_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new shared folder for tables that only the steps inside the ``with`` block read; it is removed after them."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Writes ``df`` to a new folder under the shared checkpoint folder, or to ``folder``/``job``, and returns a scan of it.

    Later steps start from the stored rows, so the loss of an executor costs a scan and not all earlier work.
    """
    return write_table(df, f"{folder}/{job}" if folder else run_folder(df.sparkSession, job))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds a setting of the session at ``value`` inside the ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def store_only(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Stores ``df`` and frees the rows shuffled for it, which are larger than all that later steps read."""
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return store(df, job, folder)


def store_in_small_batches(df: DataFrame, job: str) -> DataFrame:
    """Stores ``df`` while Python gets its rows a few megabytes at a time, by default 10,000 rows however long they are."""
    with setting(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        return store(df, job)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table of short rows for broadcast if it has at most ``rows`` rows; else leaves it to shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
