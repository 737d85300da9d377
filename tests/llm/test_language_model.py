"""Scores compared with a model that is trained on the other documents alone, counting one by one."""

import collections
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hyperspread.llm import language_model
from hyperspread.llm.language_model import score_documents


def expected(rows):
    """For each row, its number of words and its score by the rows before and after it."""
    texts = [(text or "").encode().split() for _, text in rows]
    found = []
    for i, text in enumerate(texts):
        counts = collections.Counter()
        for other in texts[:i] + texts[i + 1 :]:
            counts.update(tuple(other[at : at + size]) for size in (1, 2, 3) for at in range(len(other) - size + 1))
        total = max(sum(n for words, n in counts.items() if len(words) == 1), 1)
        score = 0.0
        for at in range(len(text)):
            for size in range(min(at, 2), -1, -1):
                before, words = tuple(text[at - size : at]), tuple(text[at - size : at + 1])
                if size == 0:
                    score += math.log(max(counts[words], 1) / total)
                elif counts[words]:
                    score += math.log(counts[words] / counts[before])
                    break
                else:
                    score += math.log(0.4)
        found.append((len(text), score))
    return found


def check(spark, rows, **settings):
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")
    got = sorted((str(r.doc_id), r.n_words, r.log_score) for r in score_documents(frame, **settings).collect())
    wanted = sorted((str(i), n, score) for (i, _), (n, score) in zip(rows, expected(rows)))
    assert [r[:2] for r in got] == [r[:2] for r in wanted]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in wanted], abs=1e-6)


@pytest.mark.parametrize("ranked, partition_words", [(1 << 21, 4_000_000), (300, 500), (1, 200), (20, 50)])
def test_scores_equal_a_model_of_the_other_documents(spark, ranked, partition_words):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}"[:6] for _ in range(3_000)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 40, 300])))) for i in range(60)]
    # Also empty texts, copies, one word over and over, and a phrase that many texts start with.
    rows += [(100, None), (101, ""), (102, rows[5][1]), (103, "w1 " * 500)]
    rows += [(200 + i, f"w1 w2 w1 w3 {rng.choice(words)}") for i in range(60)]
    check(spark, rows, ranked=ranked, partition_words=partition_words)


def test_a_documents_own_words_do_not_count(spark):
    rows = [(1, "a b a c"), (2, "a b")]
    found = {r.doc_id: r.log_score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The other text has "a" once in two words, always followed by "b"; "a" and "c" then back off to single words.
    assert found[1] == pytest.approx(math.log(1 / 2) + math.log(1) + 2 * math.log(0.16 / 2))


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    check(spark, [(1, "a b c"), (1, "a b c"), (None, "a b")])
    check(spark, [(1, "alone")])
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_partition_is_counted_in_little_memory():
    rng, size, blocks = np.random.default_rng(1), 5_000, 40
    once, packed = np.ones(size, np.int64), []
    for _ in range(blocks):
        words = [rng.integers(1, 50_000, size).astype(np.uint64) for _ in range(3)]
        rows = language_model.Rows(np.sort(rng.integers(0, 300, size)), *words, once, once, once, once)
        packed.append(language_model._pack_rows(rows, np.full(size, 3)))
    nothing = [None] * blocks
    columns = {"rows": packed, "block": range(blocks), "sums": nothing, "sizes": nothing, "ids": nothing}
    types = {"rows": pa.binary(), **language_model.SUM_TYPES}
    part = pa.table({name: pa.array(columns[name], kind) for name, kind in types.items()})
    count = language_model._counter(language_model.Counts(np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    tracemalloc.start()
    try:
        count(part)
        assert tracemalloc.get_traced_memory()[1] < 145 * size * blocks
    finally:
        tracemalloc.stop()
