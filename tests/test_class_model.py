"""The stored class model and its backtest, against plain Python over small made-up tables."""

import datetime
import random
import uuid
from collections import Counter, defaultdict

import pytest

from hyperspread.class_model import ClassModel
from hyperspread.operators import audit
from tests.helpers import incidence

ARRIVALS = "arrival_id long, nodeId long, members array<long>, arrived_at timestamp, label double"
NAN = float("nan")


def made_up_arrivals(n=60):
    """Invented arrivals over four months, some again with other hyperedges or another label, some redelivered."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        when = datetime.datetime(2024, 1, 31, 23, 30, tzinfo=datetime.UTC) + datetime.timedelta(days=rng.randrange(100))
        members = rng.choice([[], None, [rng.randrange(12) for _ in range(4)], [rng.randrange(12), None, 3]])
        rows.append((i, 100 + rng.randrange(40), members, when, rng.choice([None, NAN, 0.0, 1.0, 1.0, 2.0])))
    return rows + rows[::7]


BASE = [(v, (v * k) % 10) for v in range(30) for k in (1, 3)] + [(1, 1)]
SEEDS = {v: v % 3 for v in range(0, 30, 2)}


def settled(rows):
    """Class of each node: its known label that arrived last, ties to the smaller."""
    known = sorted((-r[3].timestamp(), r[4], r[1]) for r in rows if r[4] is not None and r[4] == r[4])
    return {node: int(label) for _, label, node in reversed(known)}


def pairs_of(rows):
    return {(r[1], e) for r in rows for e in r[2] or [] if e is not None}


def scores_of(pairs, classes):
    sizes = Counter(e for _, e in pairs)
    seeds = Counter((e, classes[v]) for v, e in pairs if v in classes)
    return {(e, c): n / sizes[e] for (e, c), n in seeds.items()}


def stored_scores(model):
    return {(r.edgeId, r.target): r.edge_score for r in model.edge_scores().collect()}


@pytest.fixture(scope="module")
def seeds(spark):
    return spark.createDataFrame(list(SEEDS.items()), "nodeId long, target int")


@pytest.fixture()
def name():
    """Models outlive a session, so each test needs a name of its own."""
    return f"test-{uuid.uuid4().hex}"


def test_learning_in_portions_equals_a_fresh_fit(spark, seeds, name):
    rows = made_up_arrivals()
    table = lambda part: spark.createDataFrame(part, ARRIVALS)
    model = ClassModel.create(spark, name, incidence(spark, BASE), seeds)
    assert stored_scores(model) == pytest.approx(scores_of(BASE, SEEDS))
    with pytest.raises(ValueError, match="already"):
        ClassModel.create(spark, name, incidence(spark, BASE), seeds)
    for part in (rows[40:], rows[:20], rows[20:40]):
        model.learn(table(part))
        model = ClassModel.load(spark, name)  # as a later job does
    assert model.version == 3 and model.learn(table(rows)) == model
    want = scores_of([*BASE, *pairs_of(rows)], settled(rows) | SEEDS)
    assert stored_scores(model) == pytest.approx(want)
    assert stored_scores(model.at(0)) == pytest.approx(scores_of(BASE, SEEDS))
    assert model.classify(table([(1, 500, [3, 3, 99], None, None)])).count() == 1


def test_nodes_that_had_rows_before_move_to_their_class(spark, seeds, name):
    model = ClassModel.create(spark, name, incidence(spark, BASE), seeds)
    when = datetime.datetime(2024, 5, 1)
    # Node 1 had no class; node 2 is a seed and keeps its own.
    rows = [(1, 1, [50], when, 2.0), (2, 2, [50], when, 0.0)]
    model = model.learn(spark.createDataFrame(rows, ARRIVALS), incidence(spark, BASE))
    assert stored_scores(model) == pytest.approx(scores_of([*BASE, (1, 50), (2, 50)], SEEDS | {1: 2}))


def test_a_model_has_to_be_there(spark):
    assert not ClassModel.exists(spark, "never-made")
    with pytest.raises(ValueError, match="no class model"):
        ClassModel.load(spark, "never-made")


def test_backtest_equals_replaying_the_months(spark, seeds):
    rows = made_up_arrivals(120)
    classes, pairs, first = settled(rows), pairs_of(rows), {}
    for r in sorted(rows, key=lambda r: r[3]):
        first.setdefault(r[1], r[3].strftime("%Y-%m"))

    def accuracy(nodes, known_pairs, known_classes):
        scores, present, hits = scores_of(known_pairs, known_classes), {e for _, e in known_pairs}, 0
        for v in nodes:
            mine = [e for n, e in pairs if n == v and e in present]
            sums = defaultdict(float)
            for e in mine:
                for c in range(3):
                    sums[c] += scores.get((e, c), 0) / len(mine)
            best = min(((-round(s, 9), c) for c, s in sums.items() if s > 0), default=(0, None))[1]
            hits += best == classes[v]
        return hits / len(nodes)

    want = {}
    for month in sorted(set(first.values())):
        nodes = [v for v, m in first.items() if m == month and v in classes]
        earlier = [(v, e) for v, e in pairs if first[v] < month]
        if nodes:
            grown = {v: c for v, c in classes.items() if first[v] < month} | SEEDS
            want[month] = (len(nodes), accuracy(nodes, BASE, SEEDS), accuracy(nodes, [*BASE, *earlier], grown))
    found = audit.backtest(incidence(spark, BASE), seeds, spark.createDataFrame(rows, ARRIVALS)).collect()
    assert {r.month: (r.n, r.start_accuracy, r.refreshed_accuracy) for r in found} == want
    assert len(want) > 2 and any(a != b for _, a, b in want.values())
