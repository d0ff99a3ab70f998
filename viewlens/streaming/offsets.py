"""Messages that the viewing topic has lost: gaps in the offsets of its partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets of one partition that are searched together.
STRETCH = 1_000_000


def lost_offsets(records: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """(partition, first_offset, last_offset, missing, time_before, time_after) for every gap in a partition's offsets.

    A topic has few partitions with very many records each, so a partition isn't sorted in one task. It is cut into
    stretches of offsets, each searched by itself. The gaps between them show in the first and last record of each
    stretch, one short row for each, which is all that is ordered by partition.
    """
    here = Window.partitionBy("partition", "stretch").orderBy("offset")
    rows = records.select("partition", "offset", "timestamp", F.floor(F.col("offset") / stretch).alias("stretch"))
    before = F.lag(F.struct("offset", "timestamp")).over(here)
    inside = rows.withColumn("before", before).select("partition", "before", F.struct("offset", "timestamp").alias("after"))
    ends = rows.groupBy("partition", "stretch").agg(
        F.min(F.struct("offset", "timestamp")).alias("after"), F.max(F.struct("offset", "timestamp")).alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("partition").orderBy("stretch"))
    between = ends.select("partition", before.alias("before"), "after")
    gaps = inside.unionByName(between).where(F.col("after.offset") > F.col("before.offset") + 1)
    return gaps.select(
        "partition",
        (F.col("before.offset") + 1).alias("first_offset"),
        (F.col("after.offset") - 1).alias("last_offset"),
        (F.col("after.offset") - F.col("before.offset") - 1).alias("missing"),
        F.col("before.timestamp").alias("time_before"),
        F.col("after.timestamp").alias("time_after"),
    )
