"""Chat windows, near-duplicate vectors and archive audits against direct results on made-up rows."""

import gzip
import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyperspread.llm import near_vectors
from hyperspread.llm.chat import Budget, digest_windows, escape, format_conversations, unescape
from hyperspread.llm.warc import audit, hash_tree, read_archive, write_archive, write_records
from tests.llm.helpers import smallest_reachable

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_escaped_texts_hold_no_control_string():
    rng = random.Random(1)
    for _ in range(2_000):
        text = "".join(rng.choice(["<", "|", "\\", ">", "<|im_end|>", "a"]) for _ in range(rng.randrange(9)))
        assert "<|" not in escape(text) and unescape(escape(text)) == text


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer folder")
@pytest.mark.parametrize("budget", [Budget(), Budget(window=100, history=30, stretch=500)])
def test_conversations_read_back_whole(spark, budget):
    # Invented turns that are full of the template's own control strings.
    rng = random.Random(3)
    parts = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "a b", "é"]
    text = lambda: rng.choice([None, "".join(rng.choice(parts) for _ in range(rng.randrange(30)))])
    rows = [(rng.choice([1, 1, 2, None]), rng.choice([None, *range(60)]), rng.choice(["user", "assistant", "a\nb", None]), text()) for _ in range(300)]
    rows.append((1, -5, "system", "be brief"))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(frame, TOKENIZER, budget)
    found = {r.conv_id: r for r in digest_windows(windows).collect()}
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    for conv_id, turns in itertools.groupby(rows, key=lambda r: r[0]):
        turns = list(turns)
        whole = "".join(f"{role or ''}\n{said or ''}\n" for _, _, role, said in turns)
        learned = "".join(said or "" for _, _, role, said in turns if role == "assistant")
        r = found.pop(conv_id)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert not found
    assert digest_windows(format_conversations(frame.where("false"), TOKENIZER)).collect() == []


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 16)  # so that groups fill several tiles
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((20, 24)), 15, 0) + rng.standard_normal((300, 24)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[3].tolist()) for i in range(40)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, []), (1003, [None] * 24), (1004, [math.nan] * 24), (1005, [1.0])]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = [i for i, _ in rows]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = smallest_reachable(ids + [i for i, _ in odd], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))])
    expected = {(i, int(n), component[i]) for i, n in zip(ids, linked.sum(1))} | {(i, 0, i) for i, _ in odd}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicate_vectors(frame).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == expected and len(found) == len(expected)


def test_products_decide_like_full_precision():
    rng = np.random.default_rng(5)
    base = rng.standard_normal((200, 64))
    units = base[rng.integers(0, 40, 200)] + rng.standard_normal((200, 64)) * 0.23
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert (near_vectors.linked_pairs(units, units, 0.95) == (units @ units.T >= 0.95)).all()


def test_audit_finds_damaged_missing_and_added_records(spark, scratch):
    # Invented pages, one of which holds what looks like another record.
    pages = [(i, f"http://x/{i}", f"<p>é {i}</p>" * (i % 7)) for i in range(300)] + [(300, None, None), (301, "u", "\r\n\r\nWARC/1.1\r\n")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive")
    assert sorted(r.page_id for r in records.select("page_id").collect()) == list(range(302))
    tree = hash_tree(records)
    assert audit(tree, hash_tree(records)).collect() == []
    other = records.where("page_id <> 40").withColumn("record", F.when(F.col("page_id") == 7, F.lit(b"?")).otherwise(F.col("record")))
    assert {(r.page_id, r.problem) for r in audit(tree, hash_tree(other)).collect()} == {(7, "changed"), (40, "missing")}
    assert {(r.page_id, r.problem) for r in audit(hash_tree(other), tree).collect()} == {(7, "changed"), (40, "added")}


def test_audit_of_a_replica_read_back_finds_only_its_damage(spark, scratch):
    # Invented pages; the replica's records are corrupted on purpose.
    pages = [(i, f"http://x/{i}", f"<p>{i}</p>" * 5) for i in range(200)] + [(9, "again", "x"), (None, "none", "y")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive")
    damage = {20: ("Length: ", "Length: x"), 30: ("Length: 4", "Length: 0"), 40: ("Length: 4", "Length: 9"), 50: ("<p>", "<b>")}
    texts = [(r.page_id, bytes(r.record)[:-4].decode()) for r in records.collect() if r.page_id != 10]
    texts = [(t.replace(*damage[i]) if i in damage else t,) for i, t in texts]
    write_records(spark.createDataFrame(texts, "value string").coalesce(2), f"{scratch}/replica")
    found = audit(hash_tree(records), hash_tree(read_archive(spark, f"{scratch}/replica"))).collect()
    assert sorted((r.page_id, r.problem) for r in found) == [(10, "missing"), *((i, "changed") for i in damage)]


@pytest.mark.parametrize("by_record", [True, False])
def test_archives_of_others_are_read(spark, scratch, by_record):
    # Invented records of the older version, compressed one by one as crawlers do, or as a whole.
    texts = [f"WARC/1.0\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {i}\r\n\r\n{'x' * i}\r\n\r\n".encode() for i in range(200)]
    os.makedirs(f"{scratch}/archive")
    packed = b"".join(map(gzip.compress, texts)) if by_record else gzip.compress(b"".join(texts))
    with open(f"{scratch}/archive/a.warc.gz", "wb") as file:
        file.write(packed)
    found = sorted((r.offset, r.page_id, bytes(r.record)) for r in read_archive(spark, f"{scratch}/archive").collect())
    assert [(i, r) for _, i, r in found] == list(enumerate(texts)) and found[-1][0] == sum(map(len, texts[:-1]))
    with open(f"{scratch}/archive/a.warc.gz", "wb") as file:
        file.write(packed[: len(packed) * 2 // 3])
    assert 0 < read_archive(spark, f"{scratch}/archive").count() < 200
