"""Hard negatives, token counts and importance resampling against plain Python over small made-up tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyperspread.llm import hard_negatives as hn
from hyperspread.llm.resampling import Target, resample, running_crcs
from hyperspread.llm.token_counts import PrefixCounter, count_tokens, longest_prefixes, prefix_counts
from tests.llm.helpers import SCHEMA, made_up_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
VECTORS = "vec_id long, embedding array<float>, label int, anchor string"


def made_up_vectors(n=300, width=6):
    """Invented vectors in a few clusters, with repeated rows, equal vectors and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + rng.normal(size=width) * 0.3).round(1).tolist(), int(rng.integers(4)), "x") for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3, None) for i in range(20)]  # ties
    rows += [rows[0], rows[30]]
    nan, inf = float("nan"), float("inf")
    rows += [(900, None, 1, "x"), (910, [1.0] * width, None, "x"), (920, [nan] + [1.0] * (width - 1), 1, "x"), (930, [inf] * width, 1, "x")]
    return [*rows, (940, [None] * width, 1, "x"), (None, [1.0] * width, 1, "x"), (950, [1.0, 2.0], 1, "x"), (960, [], 1, "x")]


def brute_force_negatives(rows, mining):
    usable = [
        (i, [math.floor(mining.scale * float(np.float32(x))) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for own, (i, v, label) in enumerate(usable):
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for k, (j, w, other) in enumerate(usable) if k != own and len(w) == len(v))
        for p, positive, same in [s for s in scored if s[2]][: mining.positives]:
            window = [s for s in scored if not s[2] and mining.least * -p <= 100 * -s[0] <= mining.most * -p]
            found += [(i, positive, r, j, -p, -s) for r, (s, j, _) in enumerate(window[: mining.negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [16, 4_096])
def test_negatives_equal_scoring_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rows, mining = made_up_vectors(), hn.Mining()
    found = hn.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, mining).collect()
    want = brute_force_negatives(rows, mining)
    assert sorted(tuple(r) for r in found) == want and len(want) > 100


def test_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hn.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    assert hn.mine_hard_negatives(spark.createDataFrame(made_up_vectors(20), VECTORS), F.lit(False)).collect() == []


def test_curve_visits_every_cell_in_single_steps():
    grid = np.array([[x, y, z] for x in range(4) for y in range(4) for z in range(4)])
    path = grid[np.lexsort(hn.hilbert_keys(grid).T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounds_spare_blocks_that_hold_nothing():
    import pyarrow as pa

    search = pa.table({"vector": [[1.0, 0.0]], "label": [1], "least": [-math.inf], "most": [math.inf]})
    zones = pa.table({"n": [5, 5, 5], "first_label": [1, 1, 2], "last_label": [1, 1, 2], "low": [[5.0, 0.0], [0.0, 0.0], [9.0, 0.0]], "high": [[6.0, 9.0], [4.0, 9.0], [9.0, 9.0]]})
    assert hn.blocks_needed(search, zones, 3, same=True).tolist() == [True, False, False]
    assert hn.blocks_needed(search, zones, 3, same=False).tolist() == [False, False, True]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def odd_texts(n=300):
    """Made-up mixtures of what splits and joins in odd ways."""
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'re", "'r", "'ll", "don't", "!!", "<|endoftext|>", "<|end", "é", "日本", "😀", "՘", "12", "===", "\x1c", "　", "'"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_every_prefix_has_the_tokenizers_count(tokenizer):
    counter = PrefixCounter(TOKENIZER)
    for i, text in enumerate(odd_texts()):
        want = [tokenizer(text[:k]) for k in range(len(text) + 1)]
        budget = i % 7
        assert counter.prefixes(text).tolist() == want
        assert (counter.total(text), counter.longest(text, budget)) == (want[-1], max(k for k, n in enumerate(want) if n <= budget))


def test_token_counts_and_budgets_of_documents(spark, tokenizer):
    rows = [*made_up_documents(n=20), *((2000 + i, t, None, None) for i, t in enumerate(odd_texts(50))), (None, "no id", None, None), (3000, "=" * 100_000, "a", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    texts = {r[0]: r[1] or "" for r in rows}
    found = count_tokens(documents, TOKENIZER, limit=100).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id]
        n = tokenizer(text)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)
        assert tokenizer(text[: r.fitting_chars]) <= 100 and (r.fitting_chars == len(text)) == (n <= 100)
    stored = longest_prefixes(prefix_counts(documents, TOKENIZER), 100)
    assert {r.doc_id: r.n_chars for r in stored.collect()} == {r.doc_id: r.fitting_chars for r in found}
    assert count_tokens(documents.limit(0), TOKENIZER).collect() == []


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def brute_force_draw(rows, wanted, target):
    def features(text):
        w = WORD.findall((text or "").translate(LOWER))
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % target.buckets for n in range(1, target.longest + 1) for i in range(len(w) - n + 1)]

    held, sought = Counter(), Counter()
    for r in rows:
        held.update(features(r[1])[1])
    for text in wanted:
        sought.update(features(text)[1])
    scale = (held.total() + target.buckets) / (sought.total() + target.buckets)
    gain = [math.floor(1000 * math.log((sought[b] + 1) * scale / (held[b] + 1))) for b in range(target.buckets)]
    found, large = [], []
    for k, (doc_id, text, *_) in enumerate(rows):
        words, f = features(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{target.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if words >= target.least_words:
            large.append(k)
    large.sort(key=lambda k: (-found[k][3], -1 if found[k][0] is None else found[k][0]))
    for rank, k in enumerate(large[: target.percent * len(large) // 100], 1):
        found[k][4] = rank
    return found


@pytest.mark.parametrize("target", [Target(), Target(longest=3, buckets=97, percent=50, least_words=2, seed=7)])
def test_draw_equals_counting_every_feature(spark, target):
    rows = [*made_up_documents(), (None, "no id " * 30, "a", None), (5, "the same id " * 30, "b", None), (1005, "A-b_c É é\x00d", "a", None)]
    wanted = ["a1 b2 c3 d4 " * 20, None, "", rows[9][1]]
    texts = spark.createDataFrame([(t, 1) for t in wanted], "text string, rank int")
    found = [list(r) for r in resample(spark.createDataFrame(rows, SCHEMA), texts, target).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(found, key=key) == sorted(brute_force_draw(rows, wanted, target), key=key)


def test_draw_from_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 5, 100, 1_001])
def test_running_crcs_follow_from_each_byte(size):
    data = np.random.default_rng(0).integers(0, 256, size).astype(np.uint8)
    plain = [zlib.crc32(data[:n].tobytes()) ^ zlib.crc32(bytes(n)) for n in range(size + 1)]
    assert running_crcs(data).tolist() == plain
