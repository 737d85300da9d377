"""Binary spreading: masking, null rules, multi-layer laws and hot-hyperedge splitting."""

import random

from pyspark.sql import functions as F

from hyperspread.operators import binary as bn
from hyperspread.operators.skew import HotKeys
from tests.helpers import SIGNAL, as_dict, close, incidence


def _random_graph(spark, seed=7, nodes=60, edges=12, rows=260):
    rnd = random.Random(seed)
    # Made-up incidence: hyperedge 0 is given a large share of the rows, as real data often has.
    pairs = [(rnd.randrange(nodes), 0 if rnd.random() < 0.3 else rnd.randrange(1, edges)) for _ in range(rows)]
    pairs += pairs[:15]
    signal = []
    for v in range(nodes + 5):
        prop = None if v % 17 == 3 else float(rnd.random() < 0.4)
        flag = None if v % 19 == 5 else rnd.random() < 0.5
        signal.append((v, prop, flag))
    return incidence(spark, pairs), spark.createDataFrame(signal, SIGNAL)


def test_prepare_masks_and_keeps_repeats(spark):
    rows = incidence(spark, [(1, 10), (1, 10), (2, 10), (3, 11), (4, 11), (5, 12)])
    # Node 5 has no signal row; 2.0 is outside 0/1 and passes as it is.
    signal = spark.createDataFrame([(1, 1.0, True), (2, 2.0, True), (3, 1.0, False), (4, None, True)], SIGNAL)
    out = bn.prepare_masked(rows, signal).collect()
    assert len(out) == 5
    vals = sorted((r["nodeId"], r["nodeProperty"]) for r in out)
    assert vals == [(1, 1.0), (1, 1.0), (2, 2.0), (3, 0.0), (4, None)]


def test_one_layer_null_rules(spark):
    rows = incidence(spark, [(1, 10), (2, 10), (3, 11), (3, 10)])
    signal = spark.createDataFrame([(1, 1.0, True), (2, 0.0, True), (3, None, True)], SIGNAL)
    prepared = bn.prepare_masked(rows, signal)
    spread = as_dict(bn.one_layer(prepared, 1.0, name="p"), "nodeId", "p")
    scores = as_dict(bn.node_scores(prepared), "nodeId", "prediction")
    # Hyperedge 11 holds only a null value, so its score is null and node 3 averages hyperedge 10 alone.
    assert close(scores[3], 0.5)
    assert spread[3] is None
    assert close(spread[1], 0.5) and close(spread[2], 0.5)


def test_duplicating_every_row_changes_nothing(spark):
    rows, signal = _random_graph(spark)
    once = as_dict(bn.one_layer(bn.prepare_masked(rows, signal), 1.0, name="p"), "nodeId", "p")
    twice = as_dict(bn.one_layer(bn.prepare_masked(rows.unionByName(rows), signal), 1.0, name="p"), "nodeId", "p")
    assert once.keys() == twice.keys()
    assert all(close(once[k], twice[k]) for k in once)


def test_alpha_zero_is_identity_and_values_stay_in_range(spark):
    rows, signal = _random_graph(spark)
    prepared = bn.prepare_masked(rows, signal).filter(F.col("nodeProperty").isin(0.0, 1.0))
    start = as_dict(prepared.groupBy("nodeId").agg(F.max("nodeProperty").alias("v")), "nodeId", "v")
    same = as_dict(bn.spread_layers(prepared, 2, alpha=0.0), "nodeId", "value")
    assert all(close(same[k], start[k]) for k in start)
    three = bn.spread_layers(prepared, 3, alpha=0.7).collect()
    assert all(0.0 <= r["value"] <= 1.0 for r in three if r["value"] is not None)


def test_layer_state_matches_plain_layers(spark):
    rows, signal = _random_graph(spark)
    prepared = bn.prepare_masked(rows, signal)
    plain = as_dict(bn.one_layer(prepared, 0.5), "nodeId", "value")
    state = bn.SpreadingState(prepared)
    stated = as_dict(state.layer(state.start, 0.5), "nodeId", "value")
    assert plain.keys() == stated.keys()
    assert all(close(plain[k], stated[k]) for k in plain)
    # Two layers by hand: the second reads only the first layer's values.
    one = bn.one_layer(prepared, 1.0)
    again = prepared.select("nodeId", "edgeId").join(one.withColumnRenamed("value", "nodeProperty"), "nodeId")
    by_hand = as_dict(bn.one_layer(again, 1.0), "nodeId", "value")
    two = as_dict(bn.spread_layers(prepared, 2, 1.0), "nodeId", "value")
    assert all(close(by_hand[k], two[k]) for k in two)


def test_split_hot_hyperedges_give_the_same_scores(spark):
    rows, signal = _random_graph(spark)
    prepared = bn.prepare_masked(rows, signal)
    plain = as_dict(bn.one_layer(prepared, 1.0, name="p"), "nodeId", "p")
    split = as_dict(bn.one_layer(prepared, 1.0, HotKeys("edgeId", {0: 4, 3: 2}), name="p"), "nodeId", "p")
    assert plain.keys() == split.keys()
    assert all(close(plain[k], split[k]) for k in plain)
    state = bn.SpreadingState(prepared, HotKeys("edgeId", {0: 5}))
    assert all(close(plain[k], v) for k, v in as_dict(state.layer(state.start, 1.0), "nodeId", "value").items())


def test_layer_rows_are_row_preserving(spark):
    rows, signal = _random_graph(spark)
    prepared = bn.prepare_masked(rows, signal)
    out = bn.layer_rows(prepared, 1.0)
    assert out.count() == prepared.count()
    per_node = out.groupBy("nodeId").agg(F.countDistinct("nodeProperty").alias("k")).filter("k > 1").count()
    assert per_node == 0


def test_explain_contributions_sum_to_the_node_score(spark):
    rows, signal = _random_graph(spark)
    prepared = bn.prepare_masked(rows, signal)
    parts = bn.explain_nodes(prepared, signal.select("nodeId"))
    sums = as_dict(parts.groupBy("nodeId").agg(F.sum("contribution").alias("s")), "nodeId", "s")
    scores = as_dict(bn.node_scores(prepared), "nodeId", "prediction")
    assert all(close(sums[k], scores[k]) for k in scores)


def test_converges_and_reports_layers(spark):
    rows, signal = _random_graph(spark)
    out = bn.spread_until_converged(bn.prepare_masked(rows, signal), alpha=0.5, tolerance=1e-6, max_layers=50)
    layers = {r["layers"] for r in out.collect()}
    assert len(layers) == 1 and 1 <= layers.pop() <= 50


def test_sending_only_changes_reaches_the_same_values(spark, caplog):
    rng = random.Random(5)
    # Made-up values; some unknown.
    values = {v: rng.choice([None, 0.0, 0.0, 0.0, 1.0]) for v in range(40)}
    rows = [(v, e, values[v]) for v, e in ((rng.randrange(40), rng.choice([0, *range(20)])) for _ in range(100))]
    prepared = spark.createDataFrame(rows, "nodeId long, edgeId long, nodeProperty double")
    with caplog.at_level("DEBUG", logger=bn.__name__):
        found = {r.nodeId: r.value for r in bn.spread_changes(prepared, tolerance=1e-3).collect()}
    want = {r.nodeId: r.value for r in bn.spread_until_converged(prepared, tolerance=1e-3).collect()}
    assert found.keys() == want.keys() and all(close(found[v], x, 1e-3) for v, x in want.items())
    sent = [r.args[2] for r in caplog.records if r.name == bn.__name__]
    assert sent[-1] < max(sent) <= len(want)
