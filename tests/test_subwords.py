"""Subword pieces: bounded vocabulary, exact round trip of every word, merges follow pair frequency."""

import re

import pytest

from hyperspread.operators import subwords as sw

# Made-up short posts; the test texts hold a character never seen in training.
TEXTS = [
    (1, "lower lowest newer newest", True),
    (2, "low low lower wider widest", True),
    (3, "newest lowest low", True),
    (4, "slower ñewest 42 zzz", False),
    (5, None, True),
]


def _texts(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "textId bigint, text string, train_set boolean")


def _restored(texts, vocabulary):
    """Each word put together again from its pieces, as ``{(textId, word_pos): word}``."""
    found = {}
    for r in sorted(sw.encode_texts(texts, vocabulary).collect(), key=lambda r: (r["textId"], r["word_pos"], r["piece_pos"])):
        parts = re.findall(r"<0x(..)>|([^<]+)", r["piece"])
        piece = b"".join(bytes.fromhex(code) if code else text.encode() for code, text in parts)
        found[r["textId"], r["word_pos"]] = found.get((r["textId"], r["word_pos"]), b"") + piece
    return {k: v.decode() for k, v in found.items()}


def test_pieces_round_trip_and_stay_within_size(spark):
    texts = _texts(spark)
    vocabulary = sw.train_pieces(texts, size=270)
    pieces = vocabulary.pieces.collect()
    assert len(pieces) <= 270 and len({r["pieceId"] for r in pieces}) == len(pieces)
    want = {(i, k): w for i, text, _ in TEXTS for k, w in enumerate((text or "").replace("42", " ").split())}
    assert _restored(texts, vocabulary) == want


def test_most_frequent_pair_merges_first(spark):
    vocabulary = sw.train_pieces(_texts(spark), size=300)
    # "lo", "ow" and "we" each occur 7 times in training words; ties go to the smaller piece.
    first = [sw.piece_text(s) for s in vocabulary.merges[0]]
    assert first == ["l", "o"]
    smaller = sw.train_pieces(_texts(spark), size=260)
    assert smaller.merges == vocabulary.merges[: len(smaller.merges)]


def test_more_letters_than_pieces_still_learns_merges(spark):
    """Four hundred different letters, each word twice: more letters than there are pieces."""
    letters = [chr(0x4E00 + k) for k in range(400)]
    rows = [(k, f"{c}{letters[0]} {c}{letters[0]}", True) for k, c in enumerate(letters)]
    texts = _texts(spark, rows)
    vocabulary = sw.train_pieces(texts, size=300)
    assert len(vocabulary.merges) >= 300 - 256
    assert _restored(texts, vocabulary) == {(k, i): c + letters[0] for k, c in enumerate(letters) for i in (0, 1)}


def test_no_room_for_bytes_is_refused(spark):
    with pytest.raises(ValueError):
        sw.train_pieces(_texts(spark), size=100)
