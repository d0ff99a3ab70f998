"""Ingest checks: row and non-missing counts per column, and distinct counts that trade exactness for speed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, row_count, non_null) for every column, from a single aggregate pass."""
    columns = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null")) for i, c in enumerate(columns)]
    )
    return one.select(
        F.lit(table_name).alias("table_name"), "row_count", F.explode(per_column).alias("entry")
    ).select("table_name", "entry.column_name", "row_count", "entry.non_null")


def dataset_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and non-missing count of every column of every table; empty text and NaN count as present."""
    result = None
    for name, df in tables.items():
        part = column_counts(df, name)
        result = part if result is None else result.unionByName(part)
    return result


def approx_distinct_counts(df: DataFrame, group: str, column: str, name: str) -> DataFrame:
    """Distinct non-NULL ``column`` values per non-NULL ``group``, estimated in one pass.

    A theta sketch of 2^14 entries is exact until it is full and about 1% off beyond. A hot group costs one sketch
    per task, merged once. The sketch skips empty text, which is a value here, so every value gets a prefix.
    """
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg(value, 14)).cast("bigint").alias(name))
    )


def orphans(child: str, child_keys: DataFrame, parent: str, parent_keys: DataFrame) -> DataFrame:
    """One row on the link from ``child`` to ``parent``: rows, NULL keys, and rows and keys without a partner.

    Both frames hold only their key. Keys are counted before the join, so a hot key meets its partner once.
    """
    counted = child_keys.toDF("key").groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    known = parent_keys.toDF("key").where(F.col("key").isNotNull()).distinct().withColumn("known", F.lit(True))
    lost = F.col("key").isNotNull() & F.col("known").isNull()

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    return counted.join(known, "key", "left").agg(
        rows_where(F.lit(True)).alias("row_count"),
        rows_where(F.col("key").isNull()).alias("null_keys"),
        rows_where(lost).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_keys"),
    ).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")
