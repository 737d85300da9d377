"""Degree tables and other summaries of the incidence table.

All of these are single aggregations that combine map-side, so a hyperedge
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.schema import EDGE, NODE, require_columns


def edge_degree(incidence: DataFrame) -> DataFrame:
    """``edgeId, edge_degree, distinct_nodes``: rows (repeats counted) and distinct members per hyperedge."""
    require_columns(incidence, NODE, EDGE)
    return incidence.groupBy(EDGE).agg(
        F.count(F.lit(1)).alias("edge_degree"), F.countDistinct(NODE).alias("distinct_nodes")
    )


def node_degree(incidence: DataFrame) -> DataFrame:
    """``nodeId, node_degree, distinct_edges``: rows (repeats counted) and distinct hyperedges per node."""
    require_columns(incidence, NODE, EDGE)
    return incidence.groupBy(NODE).agg(
        F.count(F.lit(1)).alias("node_degree"), F.countDistinct(EDGE).alias("distinct_edges")
    )


def edge_rows(incidence: DataFrame) -> DataFrame:
    """``edgeId, edge_degree``: membership rows per hyperedge."""
    return incidence.groupBy(EDGE).agg(F.count(F.lit(1)).alias("edge_degree"))


def node_rows(incidence: DataFrame) -> DataFrame:
    """``nodeId, node_degree``: membership rows per node."""
    return incidence.groupBy(NODE).agg(F.count(F.lit(1)).alias("node_degree"))


def degree_histogram(incidence: DataFrame) -> DataFrame:
    """``kind, degree, n``: how many nodes / hyperedges have each degree."""
    nodes = node_rows(incidence).select(F.lit("node").alias("kind"), F.col("node_degree").alias("degree"))
    edges = edge_rows(incidence).select(F.lit("edge").alias("kind"), F.col("edge_degree").alias("degree"))
    return nodes.unionByName(edges).groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("n"))


def approx_edge_distinct_members(incidence: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``edgeId, approx_nodes``: HyperLogLog++ estimate of distinct members per hyperedge.

    No distinct (edge, node) pairs are shuffled; each task keeps one sketch per
    hyperedge it sees. ``rsd`` is the relative standard deviation of the estimate.
    """
    require_columns(incidence, NODE, EDGE)
    return incidence.groupBy(EDGE).agg(F.approx_count_distinct(NODE, rsd).cast("long").alias("approx_nodes"))


def approx_degree_quantiles(
    incidence: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``kind, q, degree, max_degree``: approximate degree quantiles (rank error 1/accuracy) and exact maxima."""
    nodes = node_rows(incidence).select(F.lit("node").alias("kind"), F.col("node_degree").alias("degree"))
    edges = edge_rows(incidence).select(F.lit("edge").alias("kind"), F.col("edge_degree").alias("degree"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = nodes.unionByName(edges).groupBy("kind").agg(
        F.percentile_approx("degree", qs, accuracy).alias("degrees"), F.max("degree").alias("max_degree")
    )
    return summary.select(
        "kind",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("degrees").alias("degree"))).alias("i", "p"),
        "max_degree",
    ).select("kind", F.col("p.q").alias("q"), F.col("p.degree").cast("long").alias("degree"), "max_degree")


def isolated_nodes(nodes: DataFrame, incidence: DataFrame) -> DataFrame:
    """Rows of ``nodes`` whose nodeId is in no hyperedge (they receive no score)."""
    require_columns(nodes, NODE)
    present = incidence.select(NODE).distinct()
    return nodes.join(present, NODE, "left_anti")
