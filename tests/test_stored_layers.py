"""Layers over stored memberships: equal to the plain layers, and without moving the memberships again."""

import random

import pytest
from pyspark.sql import functions as F

from hyperspread.operators.binary import spread_layers
from hyperspread.operators.stored_layers import StoredIncidence, blend, spread_stored
from hyperspread.plans import binary_jobs


def prepared(spark, rows):
    return spark.createDataFrame(rows, "nodeId long, edgeId long, nodeProperty double")


def values(frame):
    return {r.nodeId: r.value for r in frame.collect()}


def made_up_rows():
    rng = random.Random(3)
    signal = [rng.choice([0.0, 1.0, None]) for _ in range(60)]
    pairs = [(rng.randrange(60), rng.randrange(20)) for _ in range(300)]
    pairs += [(node, 99) for node in range(60)] + [(7, edge) for edge in range(20)] * 2  # a large hyperedge, a large node
    return [(node, edge, signal[node]) for node, edge in pairs]


@pytest.mark.parametrize("layers, alpha, slot_rows", [(1, 1.0, 1_000), (3, 0.5, 1_000), (3, 0.5, 7)])
def test_equal_to_plain_layers(spark, layers, alpha, slot_rows):
    rows = prepared(spark, made_up_rows())
    stored = StoredIncidence(rows, slot_rows=slot_rows, bucket_rows=50)
    got, wanted = values(spread_stored(rows, layers, alpha, stored)), values(spread_layers(rows, layers, alpha))
    assert got.keys() == wanted.keys()
    assert all(got[node] == (None if value is None else pytest.approx(value)) for node, value in wanted.items())


def test_large_hyperedges_lie_in_several_slots(spark):
    stored = StoredIncidence(prepared(spark, made_up_rows()), slot_rows=7)
    assert stored.by_edge.where("edgeId = 99").select("slot").distinct().count() > 3


def test_another_signal_over_the_same_memberships(spark):
    rows = [(1, 10, 1.0), (2, 10, 0.0), (2, 11, 0.0), (3, 11, 0.0)]
    stored = StoredIncidence(prepared(spark, rows))
    other = prepared(spark, [(node, edge, 1.0 - value) for node, edge, value in rows])
    assert values(spread_stored(other, 1, 1.0, stored)) == pytest.approx({1: 0.5, 2: 0.75, 3: 1.0})


def test_layers_do_not_shuffle_the_memberships(spark):
    stored = StoredIncidence(prepared(spark, made_up_rows()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = spark.createDataFrame([(1, 1.0, 2)], "nodeId long, value double, pairs long")
        plan = stored._means(nodes, stored.by_node, "nodeId", "edgeId")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange for the node values and one for the partial sums of hyperedges.
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_nothing_to_spread(spark):
    assert spread_stored(prepared(spark, []), 2).collect() == []
    with pytest.raises(ValueError):
        spread_stored(prepared(spark, []), 0)


def test_eight_layers_of_the_job(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = values(binary_jobs.layers_8(spark, tables))
    wanted = values(spread_layers(binary_jobs._prepared(spark, tables), 8, 0.5))
    assert got == pytest.approx(wanted, nan_ok=True)


def test_a_row_for_each_node_and_hyperedge(spark):
    stored = StoredIncidence(prepared(spark, made_up_rows()))
    assert stored.by_node.count() == stored.by_node.select("nodeId").distinct().count()
    assert stored.by_edge.count() == stored.by_edge.select("edgeId").distinct().count()


def test_blended_layers_are_sums_of_plain_ones(spark):
    rows = prepared(spark, made_up_rows())
    found = rows.groupBy("nodeId").agg(F.max("nodeProperty").alias("_0"))
    for k in (1, 2, 3):
        found = found.join(spread_layers(rows, k).withColumnRenamed("value", f"_{k}"), "nodeId")
    found = found.select("nodeId", blend([F.col(f"_{k}") for k in range(4)], 0.3).alias("value"))
    assert values(found) == pytest.approx(values(spread_layers(rows, 3, 0.3)))
