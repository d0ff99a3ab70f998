"""Reusable measures: top-k reports, per-group top-n, weighted reach and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    total_of: str | None = None,
    total_name: str = "top_total",
) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered ``rank`` from 1, with the sum of ``total_of`` over them.

    ``order`` must end in a key that is unique in ``df`` so ties are broken the same way on every run. The cut is
    a sort-limit (each partition keeps its own best ``k`` before one merge), so no step ever holds more than
    ``k`` rows per partition; ranking and the total then run over the ``k`` survivors only.
    """
    top = df.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    if total_of is not None:
        top = top.withColumn(total_name, F.sum(total_of).over(Window.partitionBy()))
    return top


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, numbered from 1 by ``order``; ties are cut by the order's last key.

    Spark plans the rank filter with a group limit on the map side, so only ``n`` rows per group and partition
    reach the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def weighted_reach(pairs: DataFrame, item: str, entity: str, weight: str, name: str) -> DataFrame:
    """Sums ``weight`` once per distinct (entity, item): repeated pairs never count twice.

    ``weight`` must be a property of the entity. The distinct runs as a partial aggregate before its shuffle, so
    a hot item never gathers its repeats in one task.
    """
    return (
        pairs.select(entity, item, weight)
        .distinct()
        .groupBy(item)
        .agg(F.sum(weight).alias(name))
    )


def share_percent(count: Column, total: Column) -> Column:
    """100 * count / total as a double; NULL when the total is 0."""
    return F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))
