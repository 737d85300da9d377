"""Approximate summaries against exact counts computed by brute force in Python."""

import math
import random
from collections import Counter, defaultdict

from hyperspread.operators import degrees as dg
from tests.helpers import incidence


def _pairs(seed=11):
    rnd = random.Random(seed)
    # Made-up incidence: one hyperedge with many members, repeated rows, small hyperedges.
    pairs = [(rnd.randrange(3000), 0) for _ in range(4000)]
    pairs += [(rnd.randrange(3000), 1 + rnd.randrange(200)) for _ in range(3000)]
    return pairs + pairs[:500]


def test_approx_distinct_members_within_error(spark):
    pairs = _pairs()
    exact = defaultdict(set)
    for n, e in pairs:
        exact[e].add(n)
    got = {r["edgeId"]: r["approx_nodes"] for r in dg.approx_edge_distinct_members(incidence(spark, pairs), 0.02).collect()}
    assert got.keys() == exact.keys()
    for e, members in exact.items():
        assert abs(got[e] - len(members)) <= max(2, 0.1 * len(members))


def test_approx_degree_quantiles_bracket_exact_ranks(spark):
    pairs = _pairs()
    rows = incidence(spark, pairs)
    degs = {"node": sorted(Counter(n for n, _ in pairs).values()), "edge": sorted(Counter(e for _, e in pairs).values())}
    out = dg.approx_degree_quantiles(rows, (0.5, 0.9, 0.99), 10_000).collect()
    assert {(r["kind"], r["q"]) for r in out} == {(k, q) for k in degs for q in (0.5, 0.9, 0.99)}
    for r in out:
        values = degs[r["kind"]]
        assert r["max_degree"] == values[-1]
        # With accuracy 10,000 and a few thousand values the answer is an exact order statistic.
        assert r["degree"] == values[max(math.ceil(r["q"] * len(values)) - 1, 0)]
