"""Jobs that classify nodes, on the smallest shared tables, against plain Python over the same rows."""

import math
import os
from collections import Counter, defaultdict

import pytest

from hyperspread.plans import text_jobs
from hyperspread.plans import multiclass_jobs as jobs
from tests.helpers import half_layer, plain_layer, plain_ranking


class Tables:
    """The shared tables as plain rows, with the training seeds and one layer's class scores."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.rows = [(r.nodeId, r.edgeId) for r in self.read("memberships")]
        self.labels = {r.nodeId: r.label for r in self.read("node_labels")}
        self.splits = {(int(v), r.split) for r in self.read("split_lines") for v in r.line.split()}
        self.splits = {(v, s) for v, s in self.splits if v in self.labels}
        self.seeds = {v: {int(self.labels[v]): 1.0} for v, s in self.splits if s == "train" and not math.isnan(self.labels[v])}
        self.edges = half_layer(self.rows, self.seeds, 1)
        self.scores = half_layer(self.rows, self.edges, 0)
        self.ranking = {v: plain_ranking(cells) for v, cells in self.scores.items()}

    def read(self, name):
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet").collect()

    def run(self, job):
        return job(self.spark, self.folder).collect()

    def accuracy(self, scores):
        """Share of each split's nodes whose best class is their label."""
        best, hits, counts = {v: plain_ranking(cells)[:1] for v, cells in scores.items()}, Counter(), Counter()
        for v, split in self.splits:
            counts[split] += 1
            hits[split] += best.get(v) == [self.labels[v]]
        return {split: (pytest.approx(hits[split] / n), n) for split, n in counts.items()}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def test_scores_of_hyperedges_and_nodes(tables):
    for job, want, column in ((jobs.class_edge_scores, tables.edges, "edge_score"), (jobs.class_node_scores, tables.scores, "node_score")):
        found = {tuple(r)[:2]: r[column] for r in tables.run(job)}
        assert found == pytest.approx({(k, c): s for k, cells in want.items() for c, s in cells.items()})


def test_rankings_and_winners(tables):
    assert {(r.nodeId, r.rank): r.target for r in tables.run(jobs.class_ranking)} == {
        (v, i): c for v, ranked in tables.ranking.items() for i, c in enumerate(ranked, 1)
    }
    for job in (jobs.predicted_class, jobs.batched_argmax):
        assert {r.nodeId: r.target for r in tables.run(job)} == {v: ranked[0] for v, ranked in tables.ranking.items()}


def test_accuracy_per_split(tables):
    want = tables.accuracy(tables.scores)
    assert {r.split: (r.accuracy, r.n) for r in tables.run(jobs.classify_papers_multiclass)} == want
    assert {r.split: (r.accuracy, r.n_nodes) for r in tables.run(jobs.split_accuracy_counts)} == want
    assert {r.split: r.accuracy for r in tables.run(jobs.split_accuracy)} == {s: a for s, (a, _) in want.items()}
    twice = tables.accuracy(plain_layer(tables.rows, tables.scores))
    assert {r.split: r.accuracy for r in tables.run(jobs.multiclass_layers_2)} == {s: a for s, (a, _) in twice.items()}


def test_accuracy_over_citations_and_lists(tables):
    cited = [(r.src, r.dst) for r in tables.read("links")]
    shared = [(v, r.owner) for r in tables.read("cite_lists") for v in r.members or []]
    for job, rows in ((jobs.citation_classification, cited), (jobs.cocitation_classification, shared)):
        assert {r.split: (r.accuracy, r.n) for r in tables.run(job)} == tables.accuracy(plain_layer(rows, tables.seeds))


def test_confusions_and_candidates(tables):
    known = [(v, int(tables.labels[v])) for v, s in tables.splits if s == "test" and not math.isnan(tables.labels[v])]
    want = Counter((label, tables.ranking.get(v, [None])[0]) for v, label in known)
    assert {(r.label, r.predicted): r.n for r in tables.run(jobs.confusion_matrix)} == want
    unseen = defaultdict(list)
    for v, cells in tables.scores.items():
        for c, s in cells.items():
            if v not in tables.seeds:
                unseen[c].append((-round(s, 9), v))
    want = {(c, i): v for c, nodes in unseen.items() for i, (_, v) in enumerate(sorted(nodes)[:100], 1)}
    assert {(r.target, r.rank): r.nodeId for r in tables.run(jobs.top_nodes_per_class)} == want


def test_classes_of_arrivals(tables):
    known, joined, labels = {e for _, e in tables.rows}, defaultdict(set), {}
    for r in tables.read("arrivals"):
        joined[r.nodeId].update(e for e in r.members if e in known)
        labels[r.nodeId] = r.label
    scores = half_layer([(v, e) for v, edges in joined.items() for e in edges], tables.edges, 0)
    want = {v: (plain_ranking(cells)[0], labels[v]) for v, cells in scores.items() if plain_ranking(cells)}
    assert {r.nodeId: (r.target, r.label) for r in tables.run(jobs.classify_arrivals)} == want


def test_sentiments_from_shared_words(tables):
    vocabulary = {r.token for r in tables.run(text_jobs.vocabulary_topk)}
    rows = [(r.textId, r.token) for r in tables.run(text_jobs.edges_from_text) if r.token in vocabulary]
    index = {r.label: r.label_index for r in tables.run(text_jobs.label_index)}
    texts = {r.textId: (r.train_set, index[r.sentiment.strip().lower()]) for r in tables.read("short_texts") if r.sentiment and r.sentiment.strip()}
    scores = plain_layer(rows, {v: {c: 1.0} for v, (train, c) in texts.items() if train})
    hits, counts = Counter(), Counter()
    for v, (train, c) in texts.items():
        counts[train] += 1
        hits[train] += plain_ranking(scores.get(v, {}))[:1] == [c]
    found = {r.train_set: (r.accuracy, r.n) for r in tables.run(text_jobs.sentiment_spread_accuracy)}
    assert found == {t: (pytest.approx(hits[t] / n), n) for t, n in counts.items()}
