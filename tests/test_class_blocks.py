"""Layers over blocks of classes against plain Python, and the job that labels papers with them."""

import math
import os
import random

import pytest
from hyperspread.plans import multiclass_jobs
from tests.helpers import plain_layer, plain_ranking


def made_up_rows(n=120):
    rng = random.Random(6)
    return [(rng.randrange(30), rng.choice([0, 0, *range(12)])) for _ in range(n)]


def plain_winners(scores):
    best = {v: plain_ranking(cells) for v, cells in scores.items()}
    return {v: (ranked[0], scores[v][ranked[0]]) for v, ranked in best.items() if ranked}


def test_papers_get_the_class_of_the_best_number_of_layers(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    rows = [(r.nodeId, r.edgeId) for r in table("memberships")]
    labels = {r.nodeId: r.label for r in table("node_labels")}
    splits = {(int(v), r.split) for r in table("split_lines") for v in r.line.split()}
    scores = {v: {int(labels[v]): 1.0} for v, s in splits if s == "train" and not math.isnan(labels.get(v, math.nan))}
    valid = [v for v, s in splits if s == "valid" and v in labels]
    tried = []
    for layers in (1, 2, 3):
        scores = plain_layer(rows, scores)
        winners = plain_winners(scores)
        tried.append((-sum(winners.get(v, (None,))[0] == labels[v] for v in valid), layers, winners))
    _, layers, winners = min(tried, key=lambda t: t[:2])
    for batch_size in (5, 64):
        found = multiclass_jobs.label_unlabelled_papers(spark, folder, batch_size).collect()
        assert {r.nodeId: r.target for r in found} == {v: winners.get(v, (None,))[0] for v, x in labels.items() if math.isnan(x)}
        assert all(r.layers == layers and (r.target is None or abs(r.node_score - winners[r.nodeId][1]) < 1e-9) for r in found)
