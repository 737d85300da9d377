"""Feature vectors for nodes that have none, averaged from the nodes they share hyperedges with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.operators.multiclass import Degrees, fan_out_hot_keys, hot_edges_of, sums_of_edges
from hyperspread.operators.skew import join_splitting_hot
from hyperspread.schema import EDGE, NODE
from hyperspread.session import cut_lineage


def spread_features(incidence: DataFrame, features: DataFrame, width: int = 16) -> DataFrame:
    """``nodeId, own, features``: stored vectors as they are, and spread ones for other nodes in reach.

    A hyperedge's vector is the mean over its rows with a vector, a node's the mean over its rows whose
    hyperedge has one. Each of the ``width`` positions is averaged on its own, without nulls and NaN.
    """
    stored = features.filter(F.col("features").isNotNull()).select(NODE, F.col("features").cast("array<double>").alias("features"))
    positions = [f"_{i}" for i in range(width)]
    cells = [F.get("features", F.lit(i)).alias(p) for i, p in enumerate(positions)]
    cells = stored.select(NODE, *cells).select(NODE, *[F.when(~F.isnan(p), F.col(p)).alias(p) for p in positions])
    means = [F.avg(p).alias(p) for p in positions]
    edges = incidence.select(NODE, EDGE).join(cells, NODE).groupBy(EDGE).agg(*means)

    without = incidence.select(NODE, EDGE).join(stored.select(NODE), NODE, "left_anti")
    spread = join_splitting_hot(without, edges, EDGE, hot_edges_of(incidence), spread_by=NODE).groupBy(NODE).agg(*means)
    spread = spread.select(NODE, F.lit(False).alias("own"), F.array(*positions).alias("features"))
    return stored.select(NODE, F.lit(True).alias("own"), "features").unionByName(spread)


def spread_sparse_features(incidence: DataFrame, features: DataFrame) -> DataFrame:
    """``nodeId, position, value``: sparse vectors averaged over hyperedges, then over each node's hyperedges.

    ``features(nodeId, position, value)`` has a row for each value other than 0, so that vectors may be of any width.
    Absent positions count as 0, and so do nodes without any. Repeated memberships count; only values other than 0 return.
    """
    degrees = Degrees.stored(incidence)
    values = cut_lineage(features.select(NODE, "position", "value"), "sparse-features")
    hot = fan_out_hot_keys(incidence, values, NODE, degrees)
    sums = join_splitting_hot(incidence.select(NODE, EDGE), values, NODE, hot, spread_by=EDGE)
    sums = sums.groupBy(EDGE, "position").agg(F.sum("value").alias("value")).join(degrees.edges, EDGE)
    mean = F.col("value") / F.col("edge_degree")
    edges = cut_lineage(sums.select(EDGE, "position", mean.alias("value")).where("value <> 0"), "sparse-edge-features")

    sums = sums_of_edges(incidence, edges, "position", "value", fan_out_hot_keys(incidence, edges, EDGE, degrees))
    mean = F.col("value") / F.col("node_degree")
    return sums.join(degrees.nodes, NODE).select(NODE, "position", mean.alias("value")).where("value <> 0")
