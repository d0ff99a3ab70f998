"""Connected components of a graph that lies in a table, by alternating star contraction.

Every round hangs each node's neighbours on the smallest node near it, so paths shorten until each component is a
star around its smallest node. No component, list of neighbours or label ever lies in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import store


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def components(edges: DataFrame) -> DataFrame:
    """For edges (u, v) of integers: each ``node`` that has a neighbour and is not its component's smallest node,
    with that smallest node as ``component``."""
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = store(edges, "components")
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = store(larger, "components")
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(moved.union(nearest).distinct(), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
