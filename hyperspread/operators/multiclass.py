"""Sparse multi-class spreading: only positive (hyperedge, class) scores are stored.

    r(e, c) = seed rows of class c in e / all rows of e
    s(v, c) = sum of r(e, c) over v's rows / v's rows

Absent rows mean score 0, so the work grows with the seeds' reach, not with
nodes x classes. Winners are picked on scores rounded to 9 decimals, ties to the
smaller class, so the result does not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperspread.functions.ranking import rounded
from hyperspread.operators.degrees import edge_rows, node_rows
from hyperspread.operators.skew import HotKeys, find_hot_keys, join_splitting_hot
from hyperspread.schema import EDGE, NODE, TARGET, require_columns
from hyperspread.session import cut_lineage

EDGE_SCORE = "edge_score"
NODE_SCORE = "node_score"
# Class scores that one task may hold in a hash table: some 100 MB.
HASHED_ROWS = 1_000_000


def seed_labels(split_table: DataFrame, labels: DataFrame, split: str = "train") -> DataFrame:
    """``nodeId, target, score``: distinct nodes of ``split`` with a known label, score 1."""
    train = split_table.filter(F.col("split") == F.lit(split)).select(NODE).distinct()
    known = labels.filter(~F.isnan("label")).select(NODE, F.col("label").cast("int").alias(TARGET))
    return train.join(known, NODE).select(NODE, TARGET, F.lit(1.0).alias("score"))


def hot_edges_of(incidence: DataFrame) -> HotKeys:
    """Hyperedges of ``incidence`` with more rows than one task should hold."""
    return find_hot_keys(edge_rows(incidence), EDGE, "edge_degree")


@dataclass(frozen=True)
class Degrees:
    """Membership rows per hyperedge and per node, stored so that several layers count them once."""

    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def stored(cls, incidence: DataFrame) -> Degrees:
        return cls(cut_lineage(edge_rows(incidence), "edge-degrees"), cut_lineage(node_rows(incidence), "node-degrees"))

    @classmethod
    def counted(cls, incidence: DataFrame) -> Degrees:
        return cls(edge_rows(incidence), node_rows(incidence))


def fan_out_hot_keys(incidence: DataFrame, class_scores: DataFrame, key: str, degrees: Degrees | None = None) -> HotKeys:
    """Keys whose fan-out (membership rows x classes scored for the key) exceeds one task's share.

    A hyperedge of 80,000 rows scored for 40 classes sends 3.2 million rows out of
    the join, however few rows it holds; it is the fan-out, not the row count,
    that must be split.
    """
    classes = class_scores.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    degrees = degrees or Degrees.counted(incidence)
    rows = (degrees.edges if key == EDGE else degrees.nodes).toDF(key, "_r")
    weight = rows.join(classes, key).select(key, (F.col("_r") * F.col("_k")).alias("_w"))
    return find_hot_keys(weight, key, "_w")


def fits_in_hash_tables(stored: DataFrame) -> bool:
    """Whether a stored table, spread over the shuffle partitions, can be held as one hash table a task.

    Parquet keeps its row counts, so this reads no rows.
    """
    parts = max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return stored.count() <= parts * HASHED_ROWS


def class_edge_scores(
    incidence: DataFrame,
    seeds: DataFrame,
    labels: DataFrame | None = None,
    labelled_only: bool = False,
    multi_label: bool = False,
) -> DataFrame:
    """``edgeId, target, edge_score``: share of the hyperedge's rows held by seeds of each class.

    The denominator counts every row of the hyperedge (repeats, unlabelled and
    unknown nodes too), or with ``labelled_only`` only rows of nodes with a known
    label in ``labels``. One left join attaches each row's class; a single
    aggregation then gives both counts, and the per-hyperedge total is summed over
    at most (classes + 1) aggregated rows, never over raw rows. With
    ``multi_label`` a node may seed several classes (each counts its rows once).
    """
    require_columns(incidence, NODE, EDGE, what="incidence")
    require_columns(seeds, NODE, TARGET, what="seeds")
    if multi_label:
        # A node may seed several classes, so the degree is counted on the rows alone.
        counts = incidence.select(NODE, EDGE).join(seeds.select(NODE, TARGET).distinct(), NODE)
        counts = counts.groupBy(EDGE, TARGET).agg(F.count(F.lit(1)).alias("_n"))
        return counts.join(edge_rows(incidence), EDGE).select(
            EDGE, TARGET, (F.col("_n") / F.col("edge_degree")).alias(EDGE_SCORE)
        )
    info = seeds.select(NODE, TARGET, F.lit(1).alias("_lab"))
    if labelled_only:
        if labels is None:
            raise ValueError("labelled_only needs the label table")
        known = labels.filter(~F.isnan("label")).select(NODE, F.lit(1).alias("_known"))
        info = known.join(seeds.select(NODE, TARGET), NODE, "left").select(NODE, TARGET, F.col("_known").alias("_lab"))
    rows = incidence.select(NODE, EDGE).join(info, NODE, "left")
    counts = rows.groupBy(EDGE, TARGET).agg(F.count(F.lit(1)).alias("_n"), F.count("_lab").alias("_nl"))
    per_edge = Window.partitionBy(EDGE)
    denom = F.sum("_nl" if labelled_only else "_n").over(per_edge)
    scored = counts.select(EDGE, TARGET, "_n", denom.alias("_d"))
    return scored.filter(F.col(TARGET).isNotNull()).select(
        EDGE, TARGET, (F.col("_n") / F.col("_d")).alias(EDGE_SCORE)
    )


def sums_of_edges(incidence: DataFrame, edge_values: DataFrame, position: str, value: str, hot: HotKeys) -> DataFrame:
    """``nodeId, position, value``: each position's sum over the node's rows, partitioned by node.

    The values of ``edge_values(edgeId, position, value)`` travel as one list a hyperedge, so each membership is sent to
    its node once rather than once for each position, and is fanned out there.
    """
    lists = edge_values.groupBy(EDGE).agg(F.collect_list(F.struct(position, value)).alias("_values"))
    # Two plain lists take less room than one of pairs.
    lists = lists.select(EDGE, F.col(f"_values.{position}").alias(position), F.col(f"_values.{value}").alias(value))
    rows = join_splitting_hot(incidence.select(NODE, EDGE), lists, EDGE, hot, spread_by=NODE).select(NODE, position, value)
    rows = rows.repartition(hot.partitions, NODE) if hot.partitions else rows.repartition(NODE)
    return rows.select(NODE, F.inline(F.arrays_zip(position, value))).groupBy(NODE, position).agg(F.sum(value).alias(value))


def class_node_scores(
    incidence: DataFrame,
    edge_class_scores: DataFrame,
    hot: HotKeys | None = None,
    score_col: str = EDGE_SCORE,
    degrees: Degrees | None = None,
) -> DataFrame:
    """``nodeId, target, node_score``: mean of r(e, c) over the node's rows (absent = 0).

    Hyperedges with too many rows for one task (``hot``, found from the data when not given) are split across tasks.
    """
    require_columns(edge_class_scores, EDGE, TARGET, score_col, what="class edge scores")
    degrees = degrees or Degrees.counted(incidence)
    hot = find_hot_keys(degrees.edges, EDGE, "edge_degree") if hot is None else hot
    sums = sums_of_edges(incidence, edge_class_scores.select(EDGE, TARGET, F.col(score_col).alias("_s")), TARGET, "_s", hot)
    return sums.join(degrees.nodes, NODE).select(
        NODE, TARGET, (F.col("_s") / F.col("node_degree")).alias(NODE_SCORE)
    ).filter(F.col(NODE_SCORE) > 0)


def spread_class_scores(
    incidence: DataFrame, node_class_scores: DataFrame, hot: HotKeys | None = None, degrees: Degrees | None = None
) -> DataFrame:
    """One more multi-class layer: node scores -> hyperedge means -> node means (absent = 0).

    Both joins fan rows out to classes, so both split their hot keys: nodes
    scored for many classes on the way in, hyperedges on the way out (found
    from the data unless ``hot`` names them).
    """
    scores = cut_lineage(node_class_scores.select(NODE, TARGET, NODE_SCORE), "class-node-scores")
    degrees = degrees or Degrees.stored(incidence)
    hot_nodes = fan_out_hot_keys(incidence, scores, NODE, degrees)
    hashed = fits_in_hash_tables(scores)
    rows = join_splitting_hot(incidence.select(NODE, EDGE), scores, NODE, hot_nodes, spread_by=EDGE, hash_small=hashed)
    sums = rows.groupBy(EDGE, TARGET).agg(F.sum(NODE_SCORE).alias("_s"))
    r2 = sums.join(degrees.edges, EDGE).select(EDGE, TARGET, (F.col("_s") / F.col("edge_degree")).alias(EDGE_SCORE))
    return class_node_scores(incidence, r2, hot, degrees=degrees)


def _order(score_col: str, tie_col: str):
    return [F.desc(rounded(score_col)), F.asc(tie_col)]


def class_ranking(node_class_scores: DataFrame) -> DataFrame:
    """``nodeId, target, node_score, rank``: classes of each node ranked 1..k (rounded score desc, then target)."""
    w = Window.partitionBy(NODE).orderBy(*_order(NODE_SCORE, TARGET))
    return node_class_scores.select(NODE, TARGET, NODE_SCORE, F.row_number().over(w).cast("int").alias("rank"))


def predicted_class(node_class_scores: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``nodeId, target, node_score``: the rank-1 class of every scored node.

    The ``row_number() = 1`` filter is planned as a window group limit that keeps
    one row per node inside each task before anything is shuffled.
    """
    w = Window.partitionBy(NODE, *group_cols).orderBy(*_order(NODE_SCORE, TARGET))
    ranked = node_class_scores.withColumn("_rk", F.row_number().over(w))
    return ranked.filter(F.col("_rk") == 1).drop("_rk")


def batched_argmax(node_class_scores: DataFrame, batch_size: int = 5) -> DataFrame:
    """Winner per node over classes taken ``batch_size`` at a time, then merged by the same rule.

    Picking the best is associative, so the result equals :func:`predicted_class`.
    """
    batched = node_class_scores.withColumn("_batch", F.floor(F.col(TARGET) / F.lit(batch_size)))
    winners = predicted_class(batched, group_cols=("_batch",)).drop("_batch")
    return predicted_class(winners).select(NODE, TARGET, NODE_SCORE)


def top_nodes_per_class(node_class_scores: DataFrame, exclude: DataFrame, k: int = 100) -> DataFrame:
    """``target, rank, nodeId, node_score``: the ``k`` best non-excluded nodes of each class.

    A per-task partial top-k runs before the shuffle, so even a class held by
    most nodes sends at most ``k`` rows per task.
    """
    kept = node_class_scores.join(exclude.select(NODE).distinct(), NODE, "left_anti")
    w = Window.partitionBy(TARGET).orderBy(F.desc(rounded(NODE_SCORE)), F.asc(NODE))
    ranked = kept.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(TARGET, "rank", NODE, NODE_SCORE)


def split_accuracy(labelled: DataFrame, winners: DataFrame, distinct_nodes: bool = False) -> DataFrame:
    """``split, accuracy, n``: share of labelled-split rows whose winner equals the label.

    A node without a winner, or with a NaN label, counts as a miss.
    """
    joined = labelled.join(winners.select(NODE, TARGET), NODE, "left")
    hit = F.coalesce((F.col(TARGET).cast("double") == F.col("label")).cast("double"), F.lit(0.0))
    n = F.countDistinct(NODE) if distinct_nodes else F.count(F.lit(1))
    return joined.groupBy("split").agg(F.avg(hit).alias("accuracy"), n.alias("n"))


def confusion_matrix(labelled: DataFrame, winners: DataFrame, split: str = "test") -> DataFrame:
    """``label, predicted, n``: test nodes with a known label by true and predicted class."""
    rows = labelled.filter((F.col("split") == F.lit(split)) & ~F.isnan("label"))
    joined = rows.join(winners.select(NODE, F.col(TARGET).alias("predicted")), NODE, "left")
    return joined.groupBy(F.col("label").cast("int").alias("label"), "predicted").agg(F.count(F.lit(1)).alias("n"))


def arrival_memberships(arrivals: DataFrame) -> DataFrame:
    """``nodeId, edgeId``: distinct hyperedges each arriving node joins (redeliveries and repeats once, nulls never)."""
    require_columns(arrivals, NODE, "members", what="arrivals")
    return arrivals.select(NODE, F.explode("members").alias(EDGE)).where(F.col(EDGE).isNotNull()).distinct()


def classify_new_nodes(arrivals: DataFrame, incidence: DataFrame, edge_class_scores: DataFrame) -> DataFrame:
    """``nodeId, target, node_score, label``: class of each new node from its hyperedges' class scores.

    Only hyperedges present in ``incidence`` count; a node's score for a class is
    the sum of the class scores of those hyperedges over their number.
    """
    pairs = arrival_memberships(arrivals).join(incidence.select(EDGE).distinct(), EDGE, "left_semi")
    m = pairs.groupBy(NODE).agg(F.count(F.lit(1)).alias("_m"))
    sums = pairs.join(edge_class_scores.select(EDGE, TARGET, EDGE_SCORE), EDGE).groupBy(NODE, TARGET).agg(
        F.sum(EDGE_SCORE).alias("_s")
    )
    scores = sums.join(m, NODE).select(NODE, TARGET, (F.col("_s") / F.col("_m")).alias(NODE_SCORE)).filter(
        F.col(NODE_SCORE) > 0
    )
    labels = arrivals.groupBy(NODE).agg(F.max("label").alias("label"))
    return predicted_class(scores).join(labels, NODE).select(NODE, TARGET, NODE_SCORE, "label")
