"""Worked examples with known answers: a three-node chain, a five-node toy with classes, the identity."""

import math

from hyperspread.model import HypergraphAverager, HypergraphAveragerModel
from hyperspread.operators import binary as bn
from hyperspread.operators import multiclass as mc
from hyperspread.operators.splits import labelled_splits, parse_split_lines
from tests.helpers import LABELS, LINES, VALUES, as_dict, close, incidence

CHAIN = [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2)]


def test_chain_three_layers_fit_and_predict(spark, scratch):
    rows = incidence(spark, CHAIN)
    prepared = bn.prepare_masked(rows, spark.createDataFrame([(0, 1.0), (1, 0.0), (2, 0.0)], VALUES))
    model = HypergraphAverager(layers=3, alpha=1.0).fit(prepared)
    edges = as_dict(model.edge_scores, "edgeId", "edgeProperty")
    assert close(edges[0], 0.3125) and close(edges[1], 0.15625) and close(edges[2], 0.0625)
    known = as_dict(model.transform(rows), "nodeId", "prediction")
    assert close(known[0], 0.3125) and close(known[1], 0.234375) and close(known[2], 0.109375)
    new = as_dict(model.transform(incidence(spark, [(9, 0), (9, 1), (9, 2)])), "nodeId", "prediction")
    assert close(new[9], (0.3125 + 0.15625 + 0.0625) / 3)
    model.write().overwrite().save(f"{scratch}/model")
    loaded = HypergraphAveragerModel.load(f"{scratch}/model")
    assert loaded.getLayers() == 3 and loaded.getAlpha() == 1.0
    assert as_dict(loaded.edge_scores, "edgeId", "edgeProperty") == edges


def test_identity_incidence_keeps_labels(spark):
    rows = incidence(spark, [(0, 0), (1, 1), (2, 2)])
    prepared = bn.prepare_masked(rows, spark.createDataFrame([(0, 1.0), (1, 0.0), (2, 1.0)], VALUES))
    out = as_dict(bn.one_layer(prepared, 1.0, name="p"), "nodeId", "p")
    assert out == {0: 1.0, 1: 0.0, 2: 1.0}


TOY = [(0, 0), (0, 2), (1, 0), (1, 1), (2, 1), (2, 3), (3, 2), (3, 3), (4, 3)]


def _toy(spark):
    labels = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 0.0), (3, 0.0), (4, 1.0)], LABELS)
    lines = spark.createDataFrame([(0, "train", " 0 1 "), (1, "test", "2\t3   4"), (2, "test", "   ")], LINES)
    splits = parse_split_lines(lines)
    return incidence(spark, TOY), labels, splits


def test_toy_class_scores_winners_and_accuracy(spark):
    rows, labels, splits = _toy(spark)
    seeds = mc.seed_labels(splits, labels)
    scores = mc.class_node_scores(rows, mc.class_edge_scores(rows, seeds))
    got = {(r["nodeId"], r["target"]): r["node_score"] for r in scores.collect()}
    assert got == {(0, 0): 0.5, (0, 1): 0.25, (1, 1): 0.5, (1, 0): 0.25, (2, 1): 0.25, (3, 0): 0.25}
    winners = as_dict(mc.predicted_class(scores), "nodeId", "target")
    assert winners == {0: 0, 1: 1, 2: 1, 3: 0}
    acc = {r["split"]: (r["accuracy"], r["n"]) for r in mc.split_accuracy(labelled_splits(splits, labels), mc.predicted_class(scores)).collect()}
    assert acc["train"] == (1.0, 2)
    assert math.isclose(acc["test"][0], 1 / 3) and acc["test"][1] == 3
