"""Hot-key detection against its definition, computed by brute force."""

import random

import pytest

from hyperspread.model import HypergraphAveragerModel
from hyperspread.operators.builders import dense_reindex
from hyperspread.operators import skew
from hyperspread.operators.skew import HotKeys, find_hot_keys


def _expected(weights, parts, min_rows):
    share = max(sum(weights.values()) // parts, min_rows)
    return {k: -(-w // share) for k, w in weights.items() if w > share}


def test_hot_keys_match_the_definition(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rnd = random.Random(5)
    cases = [
        {k: rnd.randrange(1, 50) for k in range(300)},
        {**{k: rnd.randrange(1, 20) for k in range(200)}, 7: 5000, 8: 900},  # two heavy keys
        {k: 100 for k in range(parts * 3)},  # all equal: nothing is hot
        {1: 10},
    ]
    for weights in cases:
        table = spark.createDataFrame(list(weights.items()), "edgeId long, w long")
        for min_rows in (1, 50, 10_000):
            got = find_hot_keys(table, "edgeId", "w", min_rows=min_rows)
            assert got.key == "edgeId"
            assert got.buckets == _expected(weights, parts, min_rows)


def test_buckets_of_large_tables_hold_what_a_task_should(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    # More hot keys than shuffle partitions, and one of them far larger than the others.
    weights = {**{k: 20 for k in range(100)}, 7: 5000, **{k: 1 for k in range(100, 200)}}
    table = spark.createDataFrame(list(weights.items()), "edgeId long, w long")
    got = find_hot_keys(table, "edgeId", "w", min_rows=1)
    assert got.buckets == _expected(weights, got.partitions, 1)
    assert len(got.buckets) == 100 and got.buckets[7] == 500


def test_hot_keys_of_an_empty_table(spark):
    table = spark.createDataFrame([], "edgeId long, w long")
    assert find_hot_keys(table, "edgeId", "w", min_rows=1).buckets == {}


def test_hot_hyperedges_change_no_result(spark):
    rows = [(n, 1) for n in range(60)] + [(n, 2 + n % 5) for n in range(40)]
    incidence = spark.createDataFrame(rows, "nodeId long, edgeId long")
    nodes = spark.range(50).toDF("nodeId")
    whole, split = (sorted(map(tuple, dense_reindex(incidence, nodes, hot_rows=n).collect())) for n in (100_000, 1))
    assert whole == split and len(whole) == 90

    model = HypergraphAveragerModel(spark.createDataFrame([(e, e / 7) for e in range(1, 6)], "edgeId long, edgeProperty double"))
    whole = {r["nodeId"]: r["prediction"] for r in model.transform(incidence).collect()}
    model.hot = HotKeys("edgeId", {1: 4, 2: 2})
    split = {r["nodeId"]: r["prediction"] for r in model.transform(incidence).collect()}
    assert split == pytest.approx(whole) and len(whole) == 60


def test_joins_get_partitions_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    rows = spark.range(1000).selectExpr("id as nodeId", "id % 50 as edgeId")
    parts = max(100, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert skew.dealt_by(rows, "nodeId").rdd.getNumPartitions() == parts
    hot = find_hot_keys(rows.groupBy("edgeId").count(), "edgeId", "count")
    assert hot.partitions == parts
    joined = skew.join_splitting_hot(rows, rows.select("edgeId").distinct(), "edgeId", hot, spread_by="nodeId")
    assert f", {parts}" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 1000
