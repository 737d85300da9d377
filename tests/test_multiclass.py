"""Sparse multi-class spreading: equality with one-vs-rest, batching, laws of the score tables."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hyperspread.operators import binary as bn
from hyperspread.operators import multiclass as mc
from hyperspread.operators.skew import HotKeys
from tests.helpers import LABELS, VALUES, close, incidence

SEEDS = T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("target", T.IntegerType())])


def _graph(spark, seed=3, nodes=80, edges=15, rows=400, classes=7):
    rnd = random.Random(seed)
    # Made-up incidence with a hyperedge holding a large share of rows and a few nodes no label table knows.
    pairs = [(rnd.randrange(nodes + 4), 0 if rnd.random() < 0.25 else rnd.randrange(1, edges)) for _ in range(rows)]
    pairs += pairs[:20]
    seeds = [(v, rnd.randrange(classes)) for v in range(0, nodes, 3)]
    return incidence(spark, pairs), spark.createDataFrame(seeds, SEEDS)


def _scores(df, key=("nodeId", "target"), col="node_score"):
    return {tuple(r[k] for k in key): r[col] for r in df.collect()}


def test_sparse_equals_one_vs_rest_dense(spark):
    rows, seeds = _graph(spark)
    sparse = _scores(mc.class_node_scores(rows, mc.class_edge_scores(rows, seeds)))
    all_nodes = rows.select("nodeId").distinct()
    for c in range(7):
        signal = all_nodes.join(seeds.filter(F.col("target") == c).select("nodeId", F.lit(1.0).alias("hit")), "nodeId", "left")
        signal = signal.select("nodeId", F.coalesce("hit", F.lit(0.0)).alias("nodeProperty"))
        dense = bn.node_scores(bn.prepare_masked(rows, signal))
        for r in dense.collect():
            assert close(sparse.get((r["nodeId"], c), 0.0), r["prediction"])


def test_batched_winners_equal_direct_winners(spark):
    rows, seeds = _graph(spark)
    scores = mc.class_node_scores(rows, mc.class_edge_scores(rows, seeds))
    direct = _scores(mc.predicted_class(scores), key=("nodeId",), col="target")
    for size in (1, 2, 5):
        assert _scores(mc.batched_argmax(scores, size), key=("nodeId",), col="target") == direct


def test_edge_scores_sum_to_at_most_one_and_labelled_only_is_larger(spark):
    rows, seeds = _graph(spark)
    plain = mc.class_edge_scores(rows, seeds)
    sums = plain.groupBy("edgeId").agg(F.sum("edge_score").alias("s")).collect()
    assert all(r["s"] <= 1.0 + 1e-12 for r in sums)
    labels = spark.createDataFrame([(v, float(v % 5) if v % 4 else float("nan")) for v in range(80)], LABELS)
    seeds_known = seeds.join(labels.filter(~F.isnan("label")).select("nodeId"), "nodeId")
    base = _scores(mc.class_edge_scores(rows, seeds_known), key=("edgeId", "target"), col="edge_score")
    only = _scores(mc.class_edge_scores(rows, seeds_known, labels, labelled_only=True), key=("edgeId", "target"), col="edge_score")
    assert base.keys() == only.keys()
    assert all(only[k] >= base[k] - 1e-12 for k in base)


def test_split_hot_keys_and_partitioning_change_nothing(spark):
    rows, seeds = _graph(spark)
    edge_scores = mc.class_edge_scores(rows, seeds)
    plain = _scores(mc.class_node_scores(rows, edge_scores, HotKeys("edgeId", {})))
    split = _scores(mc.class_node_scores(rows, edge_scores, HotKeys("edgeId", {0: 3, 4: 2})))
    found = _scores(mc.class_node_scores(rows.repartition(3), edge_scores))
    assert plain.keys() == split.keys() == found.keys()
    assert all(close(plain[k], split[k]) and close(plain[k], found[k]) for k in plain)
    s1 = mc.class_node_scores(rows, edge_scores)
    assert all(0 < v <= 1.0 + 1e-12 for v in _scores(mc.spread_class_scores(rows, s1)).values())


def test_ties_go_to_the_smaller_class(spark):
    rows = incidence(spark, [(1, 0), (2, 0), (3, 0)])
    seeds = spark.createDataFrame([(1, 4), (2, 2)], SEEDS)
    winners = _scores(mc.predicted_class(mc.class_node_scores(rows, mc.class_edge_scores(rows, seeds))), key=("nodeId",), col="target")
    assert winners == {(1,): 2, (2,): 2, (3,): 2}
    ranks = _scores(mc.class_ranking(mc.class_node_scores(rows, mc.class_edge_scores(rows, seeds))), col="rank")
    assert ranks[(3, 2)] == 1 and ranks[(3, 4)] == 2


def test_accuracy_counts_missing_winner_and_nan_label_as_miss(spark):
    labelled = spark.createDataFrame(
        [(1, 2.0, "test"), (2, float("nan"), "test"), (3, 1.0, "test"), (1, 2.0, "valid")],
        T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("label", T.DoubleType()), T.StructField("split", T.StringType())]),
    )
    winners = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.5)], "nodeId bigint, target int, node_score double")
    acc = {r["split"]: (r["accuracy"], r["n"]) for r in mc.split_accuracy(labelled, winners).collect()}
    assert close(acc["test"][0], 1 / 3) and acc["test"][1] == 3
    assert acc["valid"] == (1.0, 1)


def test_new_nodes_use_only_known_hyperedges_once(spark):
    rows, seeds = _graph(spark)
    arrivals = spark.createDataFrame(
        [(1, 900, [0, 0, 1, 99999], 1.0), (1, 900, [0, 0, 1, 99999], 1.0), (2, 901, [], None), (3, 902, [99999], 2.0)],
        "arrival_id bigint, nodeId bigint, members array<bigint>, label double",
    )
    out = mc.classify_new_nodes(arrivals, rows, mc.class_edge_scores(rows, seeds)).collect()
    assert [r["nodeId"] for r in out] == [900]
    edge_scores = _scores(mc.class_edge_scores(rows, seeds), key=("edgeId", "target"), col="edge_score")
    want = max(((edge_scores.get((0, c), 0) + edge_scores.get((1, c), 0)) / 2, -c) for c in range(7))
    assert close(out[0]["node_score"], want[0]) and out[0]["target"] == -want[1]


def test_class_scores_are_sent_once_by_node(spark):
    rows = spark.createDataFrame([(1, 10), (2, 10), (2, 11)], "nodeId long, edgeId long")
    scores = spark.createDataFrame([(10, 0, 0.5), (10, 1, 0.5), (11, 1, 1.0)], "edgeId long, target int, edge_score double")
    found = mc.class_node_scores(rows, scores, HotKeys("edgeId", {}))
    assert _scores(found) == {(1, 0): 0.5, (1, 1): 0.5, (2, 0): 0.25, (2, 1): 0.75}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(nodeId#\d+L, target", plan)
