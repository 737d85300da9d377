"""Connected components of a graph given as an edge table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(src, dst)``; the component is its smallest node.

    Alternates two steps that keep components intact and bend all edges towards smaller nodes: each
    node ties its larger neighbours, then its smaller ones, to the smallest node it knows. The
    graph ends as stars around the smallest nodes after a number of passes that grows with the
    logarithm of its size. Each pass is written to the shared work folder. Repeated edges and loops
    are allowed; a node that has only loops is left out.
    """
    now = cut_lineage(edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    before, state = None, _signature(now)
    while state != before and state[0]:
        both = now.union(now.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = tied.groupBy("u").agg(F.min("v").alias("m"))
        now = cut_lineage(tied.join(lowest, "u").select(F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v")).union(lowest).distinct())
        before, state = state, _signature(now)
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(now.select("v", "v").distinct())


def _signature(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
