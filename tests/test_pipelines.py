"""Stored outputs: the model stream with restarts, the membership merge, quarantine, graph tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hyperspread.model import HypergraphAverager
from hyperspread.operators import binary as bn
from hyperspread.operators.multiclass import arrival_memberships
from hyperspread.operators.validate import binary_problems
from hyperspread.plans.graph_jobs import merge_memberships, write_graph_tables
from hyperspread.streaming import arrivals as arrivals_stream
from hyperspread.streaming.arrivals import scored_arrivals, start_arrival_scoring
from tests.helpers import LABELS, LINES, SIGNAL, as_dict, close, incidence

ARRIVALS = pa.schema(
    [
        ("arrival_id", pa.int64()),
        ("nodeId", pa.int64()),
        ("members", pa.list_(pa.int64())),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
        ("label", pa.float64()),
    ]
)


def _arrival_file(folder, name, rows):
    cols = list(zip(*rows))
    pq.write_table(pa.table([list(c) for c in cols], schema=ARRIVALS), os.path.join(folder, name))


def test_stream_restart_adds_nothing_twice(spark, scratch):
    rows = incidence(spark, [(1, 10), (2, 10), (3, 11), (4, 12)])
    signal = spark.createDataFrame([(1, 1.0, True), (2, 0.0, True), (3, 1.0, True), (4, None, True)], SIGNAL)
    model = HypergraphAverager(layers=1).fit(bn.prepare_masked(rows, signal))
    model.write().overwrite().save(f"{scratch}/model")
    src = f"{scratch}/arrivals"
    os.makedirs(src)
    t = __import__("datetime").datetime(2024, 5, 1)
    _arrival_file(src, "a.parquet", [(1, 100, [10, 11], t, None), (2, 101, [12, 99], t, 1.0), (1, 100, [10, 11], t, None)])
    args = (spark, src, f"{scratch}/model", f"{scratch}/out", f"{scratch}/ckpt")
    start_arrival_scoring(*args).awaitTermination()
    # A redelivery of arrival 1 and a late row for a new node come in a second file.
    _arrival_file(src, "b.parquet", [(1, 100, [10, 11], t, None), (3, 102, [11, 11], t.replace(month=4), 0.0)])
    start_arrival_scoring(*args).awaitTermination()
    start_arrival_scoring(*args).awaitTermination()
    got = scored_arrivals(spark, f"{scratch}/out").collect()
    assert sorted(r["nodeId"] for r in got) == [100, 101, 102]
    values = {r["nodeId"]: r["prediction"] for r in got}
    assert close(values[100], 0.75) and values[101] is None and close(values[102], 1.0)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_stream_updates_a_node_that_arrives_again(spark, scratch, monkeypatch, order):
    monkeypatch.setattr(arrivals_stream, "WHOLE_EVERY", 2)
    rows = incidence(spark, [(1, 10), (2, 11), (3, 12), (4, 13)])
    signal = spark.createDataFrame([(1, 1.0, True), (2, 0.0, True), (3, None, True), (4, float("nan"), True)], SIGNAL)
    HypergraphAverager(layers=1).fit(bn.prepare_masked(rows, signal)).write().overwrite().save(f"{scratch}/model")
    src = f"{scratch}/arrivals"
    os.makedirs(src)
    t = __import__("datetime").datetime(2024, 5, 1)
    arrivals = [
        [(1, 100, [10], t, None), (2, 101, [12], t, None), (3, 103, [13], t, None)],
        [(4, 100, [11, 99, 11, None], t, None), (5, 102, [99], t, None)],
        [(1, 100, [10], t, None), (6, 101, [10, 12], t.replace(month=2), None)],
        [(7, 100, [], t, None), (8, 104, None, t, None)],
    ]
    for i in order:  # each file is a run of its own, after a stop
        _arrival_file(src, f"{i}.parquet", arrivals[i])
        start_arrival_scoring(spark, src, f"{scratch}/model", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = sorted((r["nodeId"], str(r["prediction"])) for r in scored_arrivals(spark, f"{scratch}/out").collect())
    assert got == [(100, "0.5"), (101, "1.0"), (103, "nan")]


def test_merge_is_idempotent(spark, scratch):
    table = f"{scratch}/memberships"
    incidence(spark, [(1, 10), (1, 10), (2, 11)]).write.parquet(table)
    arrivals = spark.createDataFrame(
        [(1, 100, [10, 10, 12]), (1, 100, [10, 10, 12]), (2, 101, [])], "arrival_id bigint, nodeId bigint, members array<bigint>"
    )
    first = merge_memberships(spark, table, arrivals).count()
    second = merge_memberships(spark, table, arrivals).count()
    assert first == second == 5
    assert arrival_memberships(arrivals).count() == 2


def test_quarantine_and_strict_mode(spark, scratch):
    signal = spark.createDataFrame(
        [(1, 1.0, True), (2, 2.0, True), (3, None, False), (4, float("nan"), True), (5, 0.0, None)], SIGNAL
    )
    valid, bad = binary_problems(signal, quarantine=f"{scratch}/bad")
    assert sorted((r["nodeId"], r["problem"]) for r in bad.collect()) == [(2, "not_binary"), (3, "null"), (4, "not_binary")]
    assert spark.read.parquet(f"{scratch}/bad").count() == 3 and valid.count() == 2
    with pytest.raises(ValueError, match="not binary"):
        binary_problems(signal, strict=True)


def test_graph_tables_written_and_overwritten(spark, scratch):
    links = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (2, 1)], "src bigint, dst bigint")
    lines = spark.createDataFrame([(0, "train", "1 2"), (1, "test", "3 7")], LINES)
    labels = spark.createDataFrame([(1, 0.0), (2, float("nan")), (3, 1.0)], LABELS)
    for _ in range(2):
        paths = write_graph_tables(links, lines, labels, f"{scratch}/graph")
    graph = spark.read.parquet(paths["graph"])
    assert graph.count() == 4
    node_sum = spark.read.parquet(paths["node_degree"]).agg(F.sum("node_degree")).first()[0]
    edge_sum = spark.read.parquet(paths["edge_degree"]).agg(F.sum("edge_degree")).first()[0]
    assert node_sum == edge_sum == 4
    assert spark.read.parquet(paths["labels"]).count() == 3
