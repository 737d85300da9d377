"""Exact token counts of every prefix of a text, by dynamic programming over its bytes.

A byte-pair tokenizer gives a prefix exactly one last token: the token that ends there and stays apart
from the last token of the rest. So a prefix has one token more than the shorter prefix before its last
token, and one pass over a text counts all of them. With the counts stored, "how many tokens are the first
n characters" and "how much of the text fits in a budget" are look-ups; nothing is tokenized again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.llm.words import blocks

# A process remembers the counts of about this many distinct chunks of text, and this many pairs of tokens.
REMEMBERED = 2_000_000
# Characters whose counts are stored in one row.
STRETCH = 1 << 16
NEVER = 1 << 60
TOKEN_BITS = 24

# A blank between two other characters: tokens never join across it, save that they may start with it.
# Python's white space holds four control characters more than the tokenizer's; those are just not cut at.
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_WHITE = re.compile(r"[^\S\x1c-\x1f]+")
# Words that the tokenizer splits off only when they are complete.
_CONTRACTIONS = ("'re", "'ve", "'ll")


class _Apart(dict):
    """Whether two tokens can follow each other, by ``left << TOKEN_BITS | right``; found on first use."""

    def __init__(self, merges: list, ids: dict[str, int]):
        super().__init__()
        self.joined: dict[tuple[int, int], int] = {}  # rank of each merge
        self.parts: dict[int, tuple[int, int, int]] = {}  # rank, left and right part of a merged token
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.joined[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (rank, ids[left], ids[right]))

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the merge that ends it."""
        edge = [(token, NEVER)]
        while token in self.parts:
            until, token = self.parts[token][0], self.parts[token][side]
            edge.append((token, until))
        return edge

    def __missing__(self, pair: int) -> bool:
        # They stay apart unless a merge joins the end of one with the start of the other before either is complete.
        starts = self._edge(pair & (1 << TOKEN_BITS) - 1, 1)
        found = True
        for x, until_x in self._edge(pair >> TOKEN_BITS, 2):
            for y, until_y in starts:
                rank = self.joined.get((x, y))
                if rank is not None and rank < until_x and rank <= until_y:  # of equal merges the left one goes first
                    found = False
        self[pair] = found
        return found


class PrefixCounter:
    """Counts tokens as the byte-level tokenizer file at ``path`` does, without tokens added around a text."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids = model["vocab"]
        special = [t["content"] for t in content["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.apart = _Apart(model["merges"], ids)
        self.tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in special:
                self.tokens.add_word(token, (i, len(token)))
        self.tokens.make_automaton()
        self.chunks: dict[str, int] = {}

    def piece(self, symbols: str) -> list[int]:
        """Token counts of all prefixes of a piece that is tokenized by itself; one symbol stands for one byte."""
        counts, last = [0] * (len(symbols) + 1), [0] * (len(symbols) + 1)
        apart, done = self.apart, -1
        for end, (token, length) in self.tokens.iter(symbols):
            if end == done:
                continue
            start = end + 1 - length
            if not start or apart[last[start] << TOKEN_BITS | token]:
                last[end + 1], counts[end + 1], done = token, counts[start] + 1, end
        return counts

    def _learn(self, words: list[str]) -> None:
        """Count what follows a blank. These chunks start and end pieces, so that many are split as one text."""
        if not words:
            return
        pieces: dict[str, int] = {}
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        at = total = 0
        for symbols, (_, end) in self.split(" " + " ".join(words)):
            count = pieces.get(symbols)
            if count is None:
                count = pieces[symbols] = self.piece(symbols)[-1]
            total += count
            if end == ends[at]:
                self.chunks[words[at]] = total
                at, total = at + 1, 0

    def prepare(self, texts: list[str]) -> None:
        """Learn the words of several texts at once."""
        if len(self.chunks) > REMEMBERED:
            self.chunks = {}
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        new: set[str] = set()
        for text in texts:
            new.update(text.split(" "))
        new.difference_update(self.chunks)
        self._learn([w for w in new if w and not w[0].isspace() and not w[-1].isspace()])

    def _chunks(self, text: str) -> tuple[list[str], list[int]]:
        """Chunks of a text without special tokens, cut at single blanks, and the tokens of each."""
        words = text.split(" ")
        try:
            counts = list(map(self.chunks.__getitem__, words[1:]))
        except KeyError:  # other white space around a blank, or a word not prepared
            words = _SINGLE_BLANK.split(text)
            self._learn(list(set(words[1:]).difference(self.chunks)))
            counts = list(map(self.chunks.__getitem__, words[1:]))
        return words, [sum(self.piece(s)[-1] for s, _ in self.split(words[0])), *counts]

    def _segments(self, text: str) -> list[str]:
        """The text cut at special tokens, which are every other part."""
        return self.special.split(text) if self.special else [text]

    def total(self, text: str) -> int:
        """Tokens of the whole text."""
        segments = self._segments(text)
        return len(segments) // 2 + sum(sum(self._chunks(s)[1]) for s in segments[::2])

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of the text."""
        out = np.zeros(len(text) + 1, np.int64)
        at = base = 0
        for i, segment in enumerate(self._segments(text)):
            if i % 2 == 0:
                tail = self._fill(segment, out[at:], base)
            else:
                # An incomplete special token is ordinary text, and may join the piece before it.
                before, from_base = tail
                for k in range(1, len(segment)):
                    pieces = self.split(before + segment[:k])
                    out[at + k] = from_base + sum(self.piece(s)[-1] for s, _ in pieces)
                out[at + len(segment)] = base + 1
            at += len(segment)
            base = int(out[at])
        return out

    def _fill(self, segment: str, out: np.ndarray, base: int) -> tuple[str, int]:
        """Write the counts after each character of a segment; return its last piece and the count before that."""
        last, before = "", base
        for symbols, (start, end) in self.split(segment):
            piece = segment[start:end]
            counts = np.array(self.piece(symbols))
            if len(symbols) > len(piece):
                counts = counts[np.cumsum([0, *(len(c.encode()) for c in piece)])]
            out[start + 1 : end + 1] = base + counts[1:]
            if piece in _CONTRACTIONS:
                out[end - 1] = base + 2
            if start and _WHITE.fullmatch(last) and _WHITE.match(piece):
                # White space is one piece unless something follows it.
                out[start + 1] = before + sum(self.piece(s)[-1] for s, _ in self.split(last + piece[0]))
            last, before, base = piece, base, base + int(counts[-1])
        return last, before

    def longest(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens. Only the chunk at its end is looked into."""
        if len(self._segments(text)) > 1:
            return int(np.flatnonzero(self.prefixes(text) <= budget)[-1])
        words, counts = self._chunks(text)
        sums = np.cumsum(counts)
        over = int(np.searchsorted(sums, budget, "right"))
        if over == len(words):
            return len(text)
        if not over:
            return int(np.flatnonzero(self.prefixes(words[0]) <= budget)[-1])
        start = sum(map(len, words[:over])) + over - 1
        return start + int(np.flatnonzero(self.prefixes(" " + words[over]) <= budget - sums[over - 1])[-1])


@cache
def prefix_counter(path: str) -> PrefixCounter:
    """The process's counter for the tokenizer file at ``path``."""
    return PrefixCounter(path)


def _texts(batches: Iterator[pa.RecordBatch], counter: PrefixCounter) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of a block at a time, their words learned."""
    for block in blocks(batches):
        texts = [text or "" for text in block.batch.column("text").to_pylist()]
        counter.prepare(texts)
        yield block.batch.column("doc_id"), texts


def _totals(tokenizer: str, limit: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for ids, texts in _texts(batches, counter):
            totals = [counter.total(t) for t in texts]
            fitting = [len(t) if n <= limit else counter.longest(t, limit) for t, n in zip(texts, totals)]
            columns = [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    return run


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1_024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit, fitting_chars)`` of each row of ``documents(doc_id, text)``.

    ``tokenizer`` is the file of a byte-level byte-pair tokenizer. ``fitting_chars`` is the length of the longest
    prefix with at most ``limit`` tokens. Null and empty texts have no tokens; repeated and null doc_ids are counted
    like any others, and other columns are ignored. Special tokens written in a text count as one token each.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, fitting_chars long"
    counted = documents.select("doc_id", "text").mapInArrow(_totals(tokenizer, limit), schema)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def _stretches(tokenizer: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for ids, texts in _texts(batches, counter):
            for i, text in enumerate(texts):
                counts = counter.prefixes(text).astype(np.int32)
                starts = np.arange(0, len(counts), STRETCH)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(counts)), pa.int32()), pa.array(counts))
                columns = [ids.take(pa.array(np.full(len(starts), i))), pa.array(starts), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first_chars", "counts"])

    return run


def prefix_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, first_chars, counts)``: tokens of every prefix of each row of ``documents(doc_id, text)``.

    ``counts[i]`` belongs to the prefix of ``first_chars + i`` characters; a long text has several rows. Store
    the table to answer questions about lengths and budgets without the tokenizer.
    """
    schema = "doc_id long, first_chars long, counts array<int>"
    return documents.select("doc_id", "text").mapInArrow(_stretches(tokenizer), schema)


def longest_prefixes(counts: DataFrame, budget: int) -> DataFrame:
    """``(doc_id, n_chars)``: how much of each document of ``counts`` (see :func:`prefix_counts`) fits in ``budget`` tokens."""
    fits = F.transform("counts", lambda n, i: F.when(n <= budget, i))
    return counts.groupBy("doc_id").agg(F.max(F.col("first_chars") + F.array_max(fits)).alias("n_chars"))
