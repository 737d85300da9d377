"""Multi-class jobs: spread training labels over a hypergraph, pick classes, score them."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.operators import multiclass as mc
from hyperspread.operators.builders import edges_from_graph, edges_from_lists
from hyperspread.operators.class_blocks import ClassBlocks
from hyperspread.operators.skew import dealt_by
from hyperspread.operators.splits import labelled_splits, parse_split_lines
from hyperspread.plans.sql_common import SPLIT_CTES
from hyperspread.schema import NODE
from hyperspread.session import cut_lineage
from hyperspread.sources import read_table

log = logging.getLogger(__name__)

# Classes in a block, where nothing else is asked for.
WIDTH = 8


class LabelInputs:
    """The label side of a multi-class job: split pairs, labelled pairs and seeds."""

    def __init__(self, spark: SparkSession, tables: str):
        self.labels = read_table(spark, tables, "node_labels")
        self.splits = parse_split_lines(read_table(spark, tables, "split_lines"))
        self.labelled = labelled_splits(self.splits, self.labels)
        self.seeds = mc.seed_labels(self.splits, self.labels)


def classify_one_layer(incidence: DataFrame, inputs: LabelInputs) -> DataFrame:
    """``split, accuracy, n`` of the one-layer multi-class job on ``incidence``."""
    edge_scores = mc.class_edge_scores(incidence, inputs.seeds)
    winners = mc.predicted_class(mc.class_node_scores(incidence, edge_scores))
    return mc.split_accuracy(inputs.labelled, winners)


def _memberships(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "memberships")


def _node_class_scores(spark: SparkSession, tables: str) -> DataFrame:
    inc = _memberships(spark, tables)
    inputs = LabelInputs(spark, tables)
    return mc.class_node_scores(inc, mc.class_edge_scores(inc, inputs.seeds))


def classify_papers_multiclass(spark: SparkSession, tables: str) -> DataFrame:
    """One-layer multi-class job on the memberships hypergraph: accuracy and row count per split."""
    return classify_one_layer(_memberships(spark, tables), LabelInputs(spark, tables))


def citation_classification(spark: SparkSession, tables: str) -> DataFrame:
    """One-layer multi-class job where each cited paper is a hyperedge of the papers citing it."""
    incidence = edges_from_graph(read_table(spark, tables, "links"))
    return classify_one_layer(incidence, LabelInputs(spark, tables))


def cocitation_classification(spark: SparkSession, tables: str) -> DataFrame:
    """One-layer multi-class job where each adjacency list is a hyperedge of the papers it names."""
    lists = edges_from_lists(read_table(spark, tables, "cite_lists"), numbered=False)
    return classify_one_layer(lists.select(NODE, F.col("owner").alias("edgeId")), LabelInputs(spark, tables))


SEED_LABELS_SQL = "WITH" + SPLIT_CTES + "\nSELECT nodeId, target, 1.0::DOUBLE AS score FROM seeds"


def seed_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Training seeds: each labelled train node with its class as target and score 1."""
    return LabelInputs(spark, tables).seeds


def class_edge_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per hyperedge and class, the share of its membership rows held by seeds of that class."""
    return mc.class_edge_scores(dealt_by(_memberships(spark, tables), NODE), LabelInputs(spark, tables).seeds)


CLASS_EDGE_SCORES_LABELLED_ONLY_SQL = (
    "WITH"
    + SPLIT_CTES
    + """,
known AS (SELECT m.edgeId, count(*) AS d FROM memberships m JOIN node_labels l ON m.nodeId = l.nodeId
          WHERE NOT isnan(CAST(CAST(l.label AS VARCHAR) AS DOUBLE)) GROUP BY m.edgeId),
edge_cls AS (SELECT m.edgeId, s.target, count(*) AS c FROM memberships m JOIN seeds s ON m.nodeId = s.nodeId
             GROUP BY m.edgeId, s.target)
SELECT c.edgeId, c.target, c.c / k.d AS edge_score FROM edge_cls c JOIN known k ON c.edgeId = k.edgeId"""
)


def class_edge_scores_labelled_only(spark: SparkSession, tables: str) -> DataFrame:
    """As class_edge_scores, but the denominator counts only rows of nodes with a known label."""
    inputs = LabelInputs(spark, tables)
    return mc.class_edge_scores(_memberships(spark, tables), inputs.seeds, inputs.labels, labelled_only=True)


def class_node_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per node and class, the mean class score of the hyperedges the node belongs to."""
    return _node_class_scores(spark, tables)


def class_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Every node's candidate classes ranked 1..k by rounded score, ties to the smaller class."""
    return mc.class_ranking(_node_class_scores(spark, tables))


def predicted_class(spark: SparkSession, tables: str) -> DataFrame:
    """The winning class of each node that received any class score."""
    return mc.predicted_class(_node_class_scores(spark, tables))


def batched_argmax(spark: SparkSession, tables: str) -> DataFrame:
    """Winning class per node over classes taken five at a time, then merged (equals predicted_class)."""
    return mc.batched_argmax(_node_class_scores(spark, tables), batch_size=5)


def split_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of correctly classified labelled-split rows in each split."""
    inputs = LabelInputs(spark, tables)
    inc = _memberships(spark, tables)
    winners = mc.predicted_class(mc.class_node_scores(inc, mc.class_edge_scores(inc, inputs.seeds)))
    return mc.split_accuracy(inputs.labelled, winners).select("split", "accuracy")


def split_accuracy_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy per split with the number of distinct nodes evaluated."""
    inputs = LabelInputs(spark, tables)
    inc = _memberships(spark, tables)
    winners = mc.predicted_class(mc.class_node_scores(inc, mc.class_edge_scores(inc, inputs.seeds)))
    acc = mc.split_accuracy(inputs.labelled, winners, distinct_nodes=True)
    return acc.select("split", "accuracy", F.col("n").alias("n_nodes"))


def multiclass_layers_2(spark: SparkSession, tables: str) -> DataFrame:
    """Two-layer multi-class spreading; accuracy per split of the second layer's winners."""
    inputs = LabelInputs(spark, tables)
    blocks = ClassBlocks.of(_memberships(spark, tables), WIDTH)
    scores = blocks.next(cut_lineage(blocks.first(inputs.seeds), "layer"))
    return mc.split_accuracy(inputs.labelled, blocks.winners(scores)).select("split", "accuracy")


def label_unlabelled_papers(spark: SparkSession, tables: str, batch_size: int = 5, most_layers: int = 3) -> DataFrame:
    """A class for every paper without one, from the number of layers that is most accurate on the valid split.

    The accuracy per split of each number of layers is logged, and stored under the work folder as ``layer-accuracy``.
    """
    inputs = LabelInputs(spark, tables)
    blocks = ClassBlocks.of(_memberships(spark, tables), batch_size)
    winners = [cut_lineage(w, "winners") for w in blocks.winners_by_layers(inputs.seeds, most_layers)]
    reports = [mc.split_accuracy(inputs.labelled, w).withColumn("layers", F.lit(n)) for n, w in enumerate(winners, 1)]
    report = cut_lineage(reduce(DataFrame.unionByName, reports), "layer-accuracy").collect()  # a row a split and layer
    for row in sorted(report):
        log.info("%s: accuracy %.4f with %d layers", row["split"], row["accuracy"], row["layers"])
    valid = [(-row["accuracy"], row["layers"]) for row in report if row["split"] == "valid"]
    best = min(valid, default=(0, 1))[1]
    unknown = inputs.labels.where(F.isnan("label")).select(NODE)
    return unknown.join(winners[best - 1], NODE, "left").withColumn("layers", F.lit(best))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of true against predicted class on the test split."""
    inputs = LabelInputs(spark, tables)
    inc = _memberships(spark, tables)
    winners = mc.predicted_class(mc.class_node_scores(inc, mc.class_edge_scores(inc, inputs.seeds)))
    return mc.confusion_matrix(inputs.labelled, winners)


def top_nodes_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """The hundred best-scored non-seed nodes of each class, as candidate lists."""
    inputs = LabelInputs(spark, tables)
    inc = _memberships(spark, tables)
    scores = mc.class_node_scores(inc, mc.class_edge_scores(inc, inputs.seeds))
    return mc.top_nodes_per_class(scores, inputs.seeds, k=100)


def classify_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted class of each newly arrived node from the class scores of the hyperedges it joins."""
    inputs = LabelInputs(spark, tables)
    inc = _memberships(spark, tables)
    arrivals = read_table(spark, tables, "arrivals")
    return mc.classify_new_nodes(arrivals, inc, mc.class_edge_scores(inc, inputs.seeds))
