"""Segment and station counts over matched viewing messages, and the cumulative station lift.

The functions take DataFrames: ``attach_segments`` and ``running_counts`` also accept streams (a stream-static
join and a stateful aggregation); the others work on a micro-batch or on a snapshot of the running counts, whose
size is segments x stations however many messages have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.operators.measures import share_percent, top_per_group

# Names of the cube levels, by grouping id over (cluster, station_num).
LEVELS = {0: "cluster_station", 1: "cluster", 2: "station", 3: "total"}


def attach_segments(events: DataFrame, segments: DataFrame, broadcast_events: bool = True) -> DataFrame:
    """Each parsed message joined to the segment rows (household_id, cluster) of its household.

    Messages without a household, or whose household has no segment row, drop out; a household listed twice
    matches twice. ``segments`` should be a written table so each micro-batch scans it instead of recomputing it.

    The segment table grows with the households, while a micro-batch is capped by the source's per-trigger limit
    (50,000 records). So by default the micro-batch is the broadcast side: each batch scans the segment table
    once, and neither side is shuffled; a sort-merge join would re-shuffle the whole table every trigger. Pass
    ``broadcast_events=False`` for an unbounded batch input.
    """
    side = F.broadcast(events) if broadcast_events else events
    return side.join(segments.select("household_id", "cluster"), "household_id", "inner").select(
        "partition", "offset", "household_id", "station_num", "cluster"
    )


def batch_counts(matched: DataFrame) -> DataFrame:
    """(level, cluster, station_num, views) for one batch: per (cluster, station), cluster, station and total.

    One cube aggregate; the grouping id tells a rolled-up NULL from a NULL station, which is a station of its own.
    """
    level = F.element_at(F.create_map(*[F.lit(x) for item in LEVELS.items() for x in item]), F.col("gid"))
    return (
        matched.cube("cluster", "station_num")
        .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("views"))
        .select(level.alias("level"), "cluster", "station_num", "views")
    )


def summed_batch_counts(per_batch: DataFrame) -> DataFrame:
    """Sums per-batch cube counts over batches; the total row is present even when nothing matched."""
    summed = per_batch.groupBy("level", "cluster", "station_num").agg(F.sum("views").cast("bigint").alias("views"))
    total = per_batch.where(F.col("level") == F.lit("total")).agg(
        F.lit("total").alias("level"),
        F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("int").alias("station_num"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
    )
    return summed.where(F.col("level") != F.lit("total")).unionByName(total)


def running_counts(matched: DataFrame) -> DataFrame:
    """(cluster, station_num, views): matched messages per segment and station; a NULL station is a group."""
    return matched.groupBy("cluster", "station_num").agg(F.count(F.lit(1)).alias("views"))


def running_summary(counts: DataFrame) -> DataFrame:
    """One row from a counts snapshot: records, active clusters and stations (a NULL station counts as one)."""
    return counts.agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("records"),
        F.count_distinct("cluster").alias("active_clusters"),
        (
            F.count_distinct("station_num")
            + F.coalesce(F.max(F.col("station_num").isNull().cast("int")), F.lit(0))
        ).cast("bigint").alias("stations"),
    )


def cumulative_lift(counts: DataFrame, n: int = 7, subset: str = "3rds") -> DataFrame:
    """Per segment, the ``n`` stations with the highest lift against all matched messages, ranked from 1.

    subset_rating = 100 n(c, s) / n(c), general_rating = 100 n(s) / N, diff_rank their difference. The windows
    run over a counts snapshot (segments x stations rows), not over messages, and N is a scalar subquery.
    """
    total = counts.agg(F.sum("views")).scalar()
    lift = counts.select(
        "cluster",
        "station_num",
        share_percent(F.col("views"), F.sum("views").over(Window.partitionBy("cluster"))).alias("subset_rating"),
        share_percent(F.sum("views").over(Window.partitionBy("station_num")), total).alias("general_rating"),
    ).withColumn("diff_rank", F.col("subset_rating") - F.col("general_rating"))
    order = [F.col("diff_rank").desc(), F.col("station_num").asc_nulls_last()]
    return top_per_group(lift, ["cluster"], order, n).select(
        F.lit(subset).alias("subset"), "cluster", "station_num", "diff_rank", "rank"
    )

