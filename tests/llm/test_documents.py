"""Operators on documents against plain Python over small made-up tables."""

import collections
import os
import zlib

import numpy as np
import pytest

from hyperspread.llm.boosting import train
from hyperspread.llm.mixing import mix_sources
from hyperspread.llm.near_duplicates import Likeness, near_duplicate_groups
from hyperspread.llm.packing import Capacity, best_fit, pack_documents
from hyperspread.llm.quality import COUNTS, judge_documents, train_judge
from hyperspread.llm.repeats import remove_repeats
from hyperspread.llm.sharding import even_tree, grown, place_documents
from tests.llm.helpers import SCHEMA, made_up_documents, smallest_reachable, words

ROWS = made_up_documents()
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("percent, size", [(85, 3), (80, 5)])
def test_near_duplicates_equal_all_pairs(documents, percent, size):
    sets = {}
    for doc_id, text, *_ in ROWS:
        w = [x.lower() for x in words(text)]
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component = smallest_reachable(sets, links)
    found = near_duplicate_groups(documents, Likeness(percent, size)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(found) == len(ROWS) and len(links) > 5


@pytest.mark.parametrize("percent", [30, 80, 85, 99, 100])
def test_bands_miss_few_pairs_at_the_threshold(percent):
    like = Likeness(percent)
    assert (1 - (percent / 100) ** like.rows) ** like.bands <= 1e-4


@pytest.mark.parametrize("window", [4, 35])
def test_repeats_equal_counting_every_window(documents, window):
    split = {i: words(t) for i, t, *_ in ROWS}
    counts = collections.Counter(tuple(w[k : k + window]) for w in split.values() for k in range(len(w) - window + 1))
    for r in remove_repeats(documents, window).collect():
        w = split[r.doc_id]
        gone = {j for k in range(len(w) - window + 1) if counts[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        assert (r.n_words, r.n_removed, r.kept_text) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_shards_keep_their_rows_when_one_is_added(documents):
    rows = place_documents(documents, even_tree(8)).collect()
    texts = {r[0]: (r[1] or "").encode() for r in ROWS}
    slots = collections.defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(ROWS)
    assert len(grown(even_tree(8))) == 9


def test_mix_meets_its_targets(documents):
    rows = {r.doc_id: r for r in mix_sources(documents).collect()}
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for doc_id, text, source, _ in ROWS:
        r = rows[doc_id]
        assert r.size == len(words(text)) and r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    # Filling up by hand: give out by weight, cap, and share the rest again until nothing is left over.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, open_, want = 1.5 * sum(sizes.values()), set(order), {}
    while full := [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]]:
        for s in full:
            want[s] = 2 * sizes[s]
        open_ -= set(full)
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_statistics_equal_direct_counts(documents):
    found = {r.doc_id: r for r in judge_documents(documents).collect()}
    for doc_id, text, *_ in ROWS:
        w, lines, seen, dup = words(text), (text or "").split("\n"), set(), 0
        for line in lines:
            dup += bool(words(line)) and line in seen
            seen.add(line)
        counts = collections.Counter(zip(w, w[1:], w[2:]))
        again = {j for k in range(len(w) - 2) if counts[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(again))
        assert tuple(found[doc_id][c] for c in COUNTS) == expected


def test_trees_tell_held_out_documents_apart(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judge = train_judge(documents, labels.where("doc_id % 2 = 0"))
    found = judge_documents(documents, judge).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    right = found.selectExpr("avg(double(kept = (quality = 1)))").first()[0]
    assert right > 0.95


def test_scores_follow_the_constraints():
    rng = np.random.default_rng(2)
    rows = rng.random((2_000, 2))
    classes = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) + 0.2 * rng.random(2_000) > 0.6).astype(int)
    forest = train(rows, classes, (1, 0))
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(forest.score(line)) >= -1e-12).all()
    assert ((forest.score(rows) > 0.5) == classes).mean() > 0.85


def test_packing_keeps_every_limit():
    rng = np.random.default_rng(4)
    length = rng.integers(1, 100, 500)
    capacity = Capacity(tokens=100, documents=3, cost=6_000)
    sequence, offset = best_fit(length, capacity)
    for s in np.unique(sequence):
        own = length[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 6_000 or len(own) == 1)
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own[np.argsort(offset[sequence == s])])[:-1]]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer folder")
def test_pieces_hold_the_ids_of_whole_texts(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = {(r.doc_id, r.piece): r for r in pack_documents(documents, TOKENIZER).collect()}
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), 2_048)):
            part = np.array(ids[start : start + 2_048], "<u4")
            piece = pieces.pop((doc_id, k))
            assert (piece.start, piece.length, piece.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces


def test_empty_tables(spark, documents):
    none = documents.where("false")
    for found in (near_duplicate_groups(none), remove_repeats(none), place_documents(none, even_tree(8)), mix_sources(none), judge_documents(none)):
        assert found.collect() == []
    assert train_judge(none, spark.createDataFrame([], "doc_id long, quality int")) is None
