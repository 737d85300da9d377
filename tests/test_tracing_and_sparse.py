"""Traced scores, sparse vectors, suggested citations and stored degrees against plain Python."""

import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest

from hyperspread.degree_tables import DegreeTables
from hyperspread.operators.binary import spread_layers
from hyperspread.operators.features import spread_sparse_features
from hyperspread.plans import graph_jobs
from tests.helpers import incidence


def plain_sparse(rows, vectors):
    """``rows`` of (node, hyperedge), repeats counting; absent positions are 0."""
    for key in (1, 0):
        sums, counts = defaultdict(float), Counter(r[key] for r in rows)
        for row in rows:
            for position, value in vectors.get(row[1 - key], {}).items():
                sums[row[key], position] += value
        vectors = defaultdict(dict)
        for (k, position), s in sums.items():
            vectors[k][position] = s / counts[k]
    return vectors


def test_sparse_vectors_of_any_width(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(20), rng.randrange(8)) for _ in range(50)] + [(1, 2), (1, 2)]
    vectors = {v: {rng.randrange(10**12): rng.choice([1.0, -0.5, 3.0]) for _ in range(5)} for v in range(0, 20, 2)}
    features = spark.createDataFrame([(v, p, x) for v, cells in vectors.items() for p, x in cells.items()], "nodeId long, position long, value double")
    found = {(r.nodeId, r.position): r.value for r in spread_sparse_features(incidence(spark, rows), features).collect()}
    want = {(v, p): x for v, cells in plain_sparse(rows, vectors).items() for p, x in cells.items()}
    assert found == pytest.approx(want) and len({p for _, p in found}) > 40


def test_suggested_citations(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    cited = defaultdict(dict)
    for r in table("links"):
        cited[r.src][r.dst] = 1.0
    rows = [(v, r.owner) for r in table("cite_lists") for v in r.members or [] if v is not None]
    want = {}
    for v, scores in plain_sparse(rows, cited).items():
        new = sorted((-round(s, 9), d) for d, s in scores.items() if d != v and d not in cited.get(v, {}))
        want.update({(v, rank): (d, -s) for rank, (s, d) in enumerate(new[:10], 1)})
    found = {(r.nodeId, r.rank): (r.citedId, round(r.score, 9)) for r in graph_jobs.recommend_citations(spark, folder).collect()}
    assert {k: d for k, (d, _) in found.items()} == {k: d for k, (d, _) in want.items()} and len(want) > 1000
    assert all(abs(found[k][1] - s) < 2e-9 for k, (_, s) in want.items())


def test_scores_of_cited_papers_stay_partitioned_by_paper(spark, data_dir):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for large tables
    try:
        found = graph_jobs.recommend_citations(spark, os.path.join(data_dir, "sf0.001"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    moved = re.findall(r"Exchange hashpartitioning\(nodeId#\d+L?, position#", plan)
    # Only the links are, to drop repeated ones.
    assert len(moved) == 1


def test_degrees_after_merges_equal_a_recount(spark):
    base = [(1, 10), (1, 10), (2, 10), (3, 11)]
    rows = [(100, [10, 10, 12]), (2, [10, 11]), (100, [12, None, 13]), (101, []), (102, None), (100, [10, 10, 12])]
    arrivals = lambda part: spark.createDataFrame(part, "nodeId long, members array<long>")
    name = f"test-{uuid.uuid4().hex}"
    with pytest.raises(ValueError, match="no incidence table"):
        DegreeTables.open(spark, name)
    tables = DegreeTables.open(spark, name, incidence(spark, base))
    for part in (rows[3:], rows[:3]):
        tables.merge(arrivals(part))
        tables = DegreeTables.open(spark, name)  # as a later job does
    assert tables.version == 2 and tables.merge(arrivals(rows)) == tables
    merged = [(r.nodeId, r.edgeId) for r in tables.memberships().collect()]
    added = [(2, 11), (100, 10), (100, 12), (100, 13)]
    assert sorted(merged) == sorted(base + added)
    for i, kind in enumerate(["node", "edge"]):
        degrees, more = Counter(r[i] for r in merged), Counter(r[i] for r in added)
        assert {r.id: (r.degree, r.added) for r in tables.degrees(kind).collect()} == {k: (n, more[k]) for k, n in degrees.items()}
