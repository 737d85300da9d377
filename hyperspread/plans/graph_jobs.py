"""Graph jobs: build incidence tables, degrees and split tables, check references, merge new nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperspread.degree_tables import DegreeTables
from hyperspread.functions.ranking import rounded
from hyperspread.operators import builders as bd
from hyperspread.operators import degrees as dg
from hyperspread.operators.features import spread_sparse_features
from hyperspread.operators.multiclass import arrival_memberships
from hyperspread.operators.splits import labelled_splits, parse_split_lines
from hyperspread.operators.validate import count_unknown
from hyperspread.plans.sql_common import SPLIT_CTES
from hyperspread.schema import EDGE, NODE
from hyperspread.session import work_root
from hyperspread.sources import read_table
from hyperspread.sources.versions import content_name

SPLIT_TABLE_SQL = "WITH" + SPLIT_CTES + "\nSELECT nodeId, split FROM split_table"


def split_table(spark: SparkSession, tables: str) -> DataFrame:
    """The raw train / valid / test index lines parsed into distinct (nodeId, split) pairs."""
    return parse_split_lines(read_table(spark, tables, "split_lines"))


LABELS_WITH_SPLIT_SQL = "WITH" + SPLIT_CTES + "\nSELECT nodeId, label, split FROM labelled"


def labels_with_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each split node's class (NaN kept); the table evaluation runs on."""
    return labelled_splits(split_table(spark, tables), read_table(spark, tables, "node_labels"))


def write_graph_tables(links: DataFrame, lines: DataFrame, labels: DataFrame, out: str) -> dict[str, str]:
    """Write the stored graph, degree and labelled-split tables under ``out`` (overwritten on rerun).

    ``graph`` (nodeId = citing, edgeId = cited, every link one row), ``node_degree``,
    ``edge_degree`` and ``labels`` (nodeId, label, split). The degree tables are
    computed from the written graph, so the links are read once.
    """
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("graph", "node_degree", "edge_degree", "labels")}
    bd.edges_from_graph(links).write.mode("overwrite").parquet(paths["graph"])
    graph = links.sparkSession.read.parquet(paths["graph"])
    dg.node_rows(graph).write.mode("overwrite").parquet(paths["node_degree"])
    dg.edge_rows(graph).write.mode("overwrite").parquet(paths["edge_degree"])
    labelled_splits(parse_split_lines(lines), labels).write.mode("overwrite").parquet(paths["labels"])
    return paths


PREPROCESS_GRAPH_TABLES_SQL = LABELS_WITH_SPLIT_SQL


def preprocess_graph_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the classification job's stored tables and return the labelled-split table as written."""
    import hashlib

    out = f"{work_root(spark)}/hyperspread/graph-tables/{hashlib.md5(tables.encode()).hexdigest()[:12]}"
    paths = write_graph_tables(
        read_table(spark, tables, "links"), read_table(spark, tables, "split_lines"), read_table(spark, tables, "node_labels"), out
    )
    return spark.read.parquet(paths["labels"])


EDGE_DEGREE_SQL = "SELECT edgeId, count(*) AS edge_degree, count(DISTINCT nodeId) AS distinct_nodes FROM memberships GROUP BY edgeId"


def edge_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Membership rows and distinct members of every hyperedge."""
    return dg.edge_degree(read_table(spark, tables, "memberships"))


NODE_DEGREE_SQL = "SELECT nodeId, count(*) AS node_degree, count(DISTINCT edgeId) AS distinct_edges FROM memberships GROUP BY nodeId"


def node_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Membership rows and distinct hyperedges of every node."""
    return dg.node_degree(read_table(spark, tables, "memberships"))


DEGREE_HISTOGRAM_SQL = """
SELECT 'node' AS kind, d AS degree, count(*) AS n FROM (SELECT count(*) AS d FROM memberships GROUP BY nodeId) GROUP BY d
UNION ALL
SELECT 'edge' AS kind, d AS degree, count(*) AS n FROM (SELECT count(*) AS d FROM memberships GROUP BY edgeId) GROUP BY d"""


def degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many nodes and hyperedges have each degree."""
    return dg.degree_histogram(read_table(spark, tables, "memberships"))


def approx_edge_distinct_members(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based estimate of distinct members per hyperedge."""
    return dg.approx_edge_distinct_members(read_table(spark, tables, "memberships"))


def approx_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile degrees of nodes and hyperedges, with exact maxima."""
    return dg.approx_degree_quantiles(read_table(spark, tables, "memberships"))


ISOLATED_NODES_SQL = "SELECT nodeId, label FROM node_labels WHERE nodeId NOT IN (SELECT nodeId FROM memberships)"


def isolated_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Known nodes in no hyperedge, with their label."""
    return dg.isolated_nodes(read_table(spark, tables, "node_labels"), read_table(spark, tables, "memberships"))


DENSE_REINDEX_SQL = """
WITH nodes AS (SELECT nodeId, row_number() OVER (ORDER BY nodeId) - 1 AS node_index FROM node_labels),
edges AS (SELECT edgeId, row_number() OVER (ORDER BY edgeId) - 1 AS edge_index FROM (SELECT DISTINCT edgeId FROM memberships))
SELECT m.nodeId, m.edgeId, n.node_index, e.edge_index
FROM memberships m JOIN nodes n ON m.nodeId = n.nodeId JOIN edges e ON m.edgeId = e.edgeId"""


def dense_reindex(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive node and hyperedge ids; rows of unknown nodes dropped after numbering."""
    return bd.dense_reindex(read_table(spark, tables, "memberships"), read_table(spark, tables, "node_labels"))


EDGES_FROM_GRAPH_SQL = "SELECT src AS nodeId, dst AS edgeId FROM links"


def edges_from_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Citation links as incidence rows: each cited paper a hyperedge of its citing papers."""
    return bd.edges_from_graph(read_table(spark, tables, "links"))


EDGES_FROM_LISTS_SQL = """
WITH owners AS (SELECT owner, members, row_number() OVER (ORDER BY owner) - 1 AS edgeId FROM cite_lists)
SELECT u.nodeId, o.edgeId, o.owner FROM owners o, unnest(o.members) AS u(nodeId)"""


def edges_from_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacency lists as incidence rows: one hyperedge per owner, numbered by owner order."""
    return bd.edges_from_lists(read_table(spark, tables, "cite_lists"))


EDGES_FROM_INTERACTIONS_SQL = "SELECT movieId AS nodeId, userId AS edgeId FROM ratings"


def edges_from_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings as incidence rows: each user a hyperedge of the movies rated."""
    return bd.edges_from_interactions(read_table(spark, tables, "ratings"))


ATTACH_FEATURES_SQL = """
SELECT l.nodeId, l.label, f.features FROM node_labels l LEFT JOIN node_features f ON l.nodeId = f.nodeId"""


def attach_features(spark: SparkSession, tables: str) -> DataFrame:
    """Every label row with its node's feature vector (null when it has none)."""
    return bd.attach_features(read_table(spark, tables, "node_labels"), read_table(spark, tables, "node_features"))


VALIDATE_REFERENCES_SQL = """
SELECT 'membership_node_unknown' AS "check", count(*) AS n FROM memberships WHERE nodeId NOT IN (SELECT nodeId FROM node_labels)
UNION ALL
SELECT 'node_without_membership', count(*) FROM node_labels WHERE nodeId NOT IN (SELECT nodeId FROM memberships)
UNION ALL
SELECT 'signal_node_unknown', count(*) FROM node_signal WHERE nodeId NOT IN (SELECT nodeId FROM node_labels)
UNION ALL
SELECT 'arrival_edge_unknown', count(*) FROM (SELECT DISTINCT a.nodeId, u.edgeId FROM arrivals a, unnest(a.members) AS u(edgeId))
    WHERE edgeId NOT IN (SELECT edgeId FROM memberships)
UNION ALL
SELECT 'rating_movie_unknown', count(*) FROM ratings WHERE movieId NOT IN (SELECT movieId FROM movies)"""


def validate_references(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of rows naming nodes, hyperedges or movies that the other tables do not know."""
    t = {n: read_table(spark, tables, n) for n in ("memberships", "node_labels", "node_signal", "arrivals", "ratings", "movies")}
    checks = [
        ("membership_node_unknown", count_unknown(t["memberships"], NODE, t["node_labels"])),
        ("node_without_membership", count_unknown(t["node_labels"], NODE, t["memberships"])),
        ("signal_node_unknown", count_unknown(t["node_signal"], NODE, t["node_labels"])),
        ("arrival_edge_unknown", count_unknown(arrival_memberships(t["arrivals"]), EDGE, t["memberships"])),
        ("rating_movie_unknown", count_unknown(t["ratings"], "movieId", t["movies"])),
    ]
    out = None
    for name, counts in checks:
        row = counts.select(F.lit(name).alias("check"), "n")
        out = row if out is None else out.unionByName(row)
    return out


def merge_memberships(spark: SparkSession, table: str, arrivals: DataFrame) -> DataFrame:
    """Upsert arriving nodes' memberships into the incidence table stored at ``table``.

    Adds one row per distinct (new node, hyperedge) pair not already stored;
    existing rows stay as they are (repeats kept). The check reads only stored
    rows of the arriving nodes, so a rerun or a redelivery adds nothing, and the
    new rows are appended as new files (a failed run commits none of them).
    """
    current = spark.read.parquet(table)
    pairs = arrival_memberships(arrivals)
    stored = current.select(NODE, EDGE).join(pairs.select(NODE).distinct(), NODE, "left_semi")
    fresh = pairs.join(stored.distinct(), [NODE, EDGE], "left_anti")
    fresh.select(NODE, EDGE).write.mode("append").parquet(table)
    return spark.read.parquet(table)



def recommend_citations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """``nodeId, rank, citedId, score``: the ``k`` papers that each paper's fellows in author and paper lists cite most.

    What a paper cites is a sparse vector with a position for each cited paper. The vectors are averaged over shared
    lists; the highest positions that the paper doesn't cite itself are suggested.
    """
    cited = read_table(spark, tables, "links").select(F.col("src").alias(NODE), F.col("dst").alias("position")).distinct()
    lists = bd.edges_from_lists(read_table(spark, tables, "cite_lists"), numbered=False)
    shared = lists.where(F.col(NODE).isNotNull()).select(NODE, F.col("owner").alias(EDGE))
    scores = spread_sparse_features(shared, cited.withColumn("value", F.lit(1.0)))
    # The scores lie partitioned by paper, and joining a paper's own citations as one list leaves them there.
    own = cited.groupBy(NODE).agg(F.collect_list("position").alias("own"))
    known = F.coalesce(F.array_contains("own", F.col("position")), F.lit(False))
    new = scores.where(F.col("position") != F.col(NODE)).join(own, NODE, "left").where(~known)
    order = Window.partitionBy(NODE).orderBy(F.desc(rounded("value")), "position")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(NODE, "rank", F.col("position").alias("citedId"), F.col("value").alias("score"))


def refresh_degree_tables(spark: SparkSession, tables: str, name: str | None = None) -> DataFrame:
    """``kind, id, degree, added`` of all nodes and hyperedges, once the arrivals are merged into the stored tables.

    The tables are stored under ``name``; unless given, it stands for the tables' content. A rerun adds nothing.
    """
    memberships, arrivals = read_table(spark, tables, "memberships"), read_table(spark, tables, "arrivals")
    stored = DegreeTables.open(spark, name or content_name("degrees", memberships, arrivals), memberships).merge(arrivals)
    return stored.degrees("node").select(F.lit("node").alias("kind"), "*").union(stored.degrees("edge").select(F.lit("edge").alias("kind"), "*"))
