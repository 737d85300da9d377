"""Binary jobs on small tables written for the test, against results worked out by hand."""

import os

from hyperspread.model import HypergraphAverager
from hyperspread.operators import binary as bn
from hyperspread.operators import skew
from hyperspread.operators.stored_layers import StoredIncidence
from hyperspread.plans import binary_jobs
from hyperspread.streaming.arrivals import scored_arrivals, start_arrival_scoring


def _write(spark, folder, memberships, signals):
    spark.createDataFrame(memberships, "nodeId long, edgeId long").write.parquet(f"{folder}/memberships.parquet")
    spark.createDataFrame(signals, "nodeId long, nodeProperty double, training_set boolean").write.parquet(f"{folder}/node_signal.parquet")
    return folder


def test_close_predictions_are_ranked_apart(spark, scratch):
    # Nodes 8 and 9 get the means 0.5 and 0.5 + 5e-10.
    memberships = [(1, 1), (8, 1), (2, 2), (9, 2)]
    signals = [(1, 1.0, True), (8, 0.0, False), (2, 1.0 + 1e-9, True), (9, 0.0, False)]
    found = binary_jobs.retrieval_ranking(spark, _write(spark, scratch, memberships, signals)).collect()
    assert {r.nodeId: r.rank for r in found} == {9: 1, 8: 2}


def test_oversized_hyperedges_are_left_out(spark, scratch):
    # Hyperedge 1 has four rows; without it node 3 sees only hyperedge 2, where one of two members is positive.
    memberships = [(1, 1), (2, 1), (3, 1), (4, 1), (3, 2), (5, 2)]
    signals = [(n, float(n == 5), True) for n in range(1, 6)]
    found = binary_jobs.capped_edge_spread(spark, _write(spark, scratch, memberships, signals), cap=3).collect()
    assert {r.nodeId: r.prediction for r in found} == {3: 0.5, 5: 0.5}


def _spread(rows, values, alpha):
    """One layer in plain Python over distinct (node, edge) rows."""
    edges, nodes = {}, {}
    for node, edge in rows:
        edges.setdefault(edge, []).append(values[node])
    for node, edge in rows:
        nodes.setdefault(node, []).append(sum(edges[edge]) / len(edges[edge]))
    return {n: (1 - alpha) * values[n] + alpha * sum(m) / len(m) for n, m in nodes.items()}


ROWS = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3), (5, 3)]
START = {1: 1.0, 2: 0.0, 3: 0.0, 4: 1.0, 5: 0.0}


def _prepared(spark):
    return spark.createDataFrame([(n, e, START[n]) for n, e in ROWS], "nodeId long, edgeId long, nodeProperty double")


def test_converged_values_and_layers(spark):
    values, layers = START, 0
    while True:
        new, layers = _spread(ROWS, values, 0.5), layers + 1
        change, values = max(abs(new[n] - values[n]) for n in new), new
        if change < 1e-3:
            break
    found = bn.spread_until_converged(_prepared(spark), alpha=0.5, tolerance=1e-3).collect()
    assert {r.layers for r in found} == {layers}
    assert all(abs(r.value - values[r.nodeId]) < 1e-9 for r in found)


def test_plans_of_many_layers_stay_short_and_right(spark):
    def lines(layers):
        scores = HypergraphAverager(layers=layers).fit(_prepared(spark)).edge_scores
        return len(scores._jdf.queryExecution().toString().splitlines()), {r.edgeId: r.edgeProperty for r in scores.collect()}

    (two, _), (seven, scores) = lines(2), lines(7)
    assert seven <= two
    values = START
    for _ in range(6):
        values = _spread(ROWS, values, 1.0)
    for edge, score in scores.items():
        members = [values[n] for n, e in ROWS if e == edge]
        assert abs(score - sum(members) / len(members)) < 1e-9


def test_stream_without_a_known_hyperedge_scores_nothing(spark, scratch):
    HypergraphAverager().fit(_prepared(spark)).write().save(f"{scratch}/model")
    row = "1L arrival_id, 77L nodeId, array(999L) members, timestamp'2024-01-01' arrived_at, 1D label"
    spark.range(1).selectExpr(*row.split(", ")).write.parquet(f"{scratch}/in")
    start_arrival_scoring(spark, f"{scratch}/in", f"{scratch}/model", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert os.path.isdir(f"{scratch}/out")
    assert scored_arrivals(spark, f"{scratch}/out").collect() == []


def test_all_settings_come_from_three_layers(spark, scratch, monkeypatch):
    # Both nodes see the mean 0.5 in every layer; with alpha 0.5 node 2 gets halfway there, from 0, each time.
    done, layer = [], StoredIncidence.layer
    monkeypatch.setattr(StoredIncidence, "layer", lambda *given: done.append(given[2]) or layer(*given))
    folder = _write(spark, scratch, [(1, 1), (2, 1)], [(1, 1.0, True), (2, 1.0, False)])
    found = {(r.layers, r.alpha): (r.mae, r.n) for r in binary_jobs.tune_layers_alpha(spark, folder).collect()}
    assert found == {(1, 0.5): (0.75, 1), (2, 0.5): (0.625, 1), (3, 0.5): (0.5625, 1)} | {(k, 1.0): (0.5, 1) for k in (1, 2, 3)}
    assert done == [1.0, 1.0, 1.0]


def test_explained_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    rows = [(node, edge, float(node % 2)) for node in range(100) for edge in range(10)]
    prepared = spark.createDataFrame(rows, "nodeId long, edgeId long, nodeProperty double")
    found = bn.explain_nodes(prepared, prepared.select("nodeId"))
    assert found.rdd.getNumPartitions() == 100
    assert {r.contribution for r in found.collect()} == {0.05}
