"""Removing passages that occur more than once, by relative parsing against a partitioned index.

Comparing every document with every reference text would take quadratic work. Instead all texts are
indexed by anchors: in each window of consecutive words, the short word sequence with the smallest
hash. Equal windows have equal anchors, so a document is parsed only where its anchors occur again. The
stretch of text whose windows share an anchor is a factor. A factor that the index holds more than
once is repeated as a whole; the others lie at the edges of repeated passages, and their windows are
looked up one by one. The result is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.llm.words import Block, StretchHashes, blocks

# Words in an anchor. Shorter ones recur by chance, longer ones make more anchors.
ANCHOR = 8


def _anchors(block: Block, codes: StretchHashes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each window of a block's texts, and its anchor's hash and first word (the leftmost smallest)."""
    starts = block.window_starts(window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    length = min(ANCHOR, window)
    at = np.arange(len(block.row) - length + 1)
    value = codes.of(at, at + length)
    width, wanted = 1, window - length + 1
    while width < wanted:  # the smallest of twice as many neighbours each time
        step = min(width, wanted - width)
        lower = value[step:] < value[:-step]
        value, at = np.where(lower, value[step:], value[:-step]), np.where(lower, at[step:], at[:-step])
        width += step
    return starts, value[starts], at[starts]


def _runs(anchor_at: np.ndarray) -> np.ndarray:
    """Where the windows of another anchor begin. Anchors never move back, so each has one run."""
    return np.flatnonzero(np.append(True, anchor_at[1:] != anchor_at[:-1])) if len(anchor_at) else np.zeros(0, np.int64)


def _indexer(window: int, by_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            starts, value, at = _anchors(block, StretchHashes(block.word_codes()), window)
            begin = _runs(at)
            found = value[begin]
            if by_text:
                keys = block.batch.column("key").to_numpy()[block.row[starts[begin]]]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(keys, pa.int64())], names=["anchor", "key"])
            else:
                found, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["anchor", "n"])

    return run


def _factorer(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # factors whose windows this task has listed already
        for block in blocks(batches):
            codes = StretchHashes(block.word_codes())
            starts, value, at = _anchors(block, codes, window)
            begin = _runs(at)
            end = np.append(begin[1:], len(starts))
            row = block.row[starts[begin]]
            lists = block.batch.column("anchors")
            wanted = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            # Anchors are looked up for each text: its number is mixed into both sides.
            salt = np.uint64(0x9E3779B97F4A7C15)
            again = np.isin(value[begin] + row.astype(np.uint64) * salt, wanted.view(np.uint64) + owner.astype(np.uint64) * salt)
            begin, end, row = begin[again], end[again], row[again]
            first = starts[begin]
            factor = codes.of(first, starts[end - 1] + window).view(np.int64)
            fresh = np.zeros(len(factor), bool)
            found, place = np.unique(factor, return_index=True)
            fresh[place[[f not in seen for f in found.tolist()]]] = True
            seen.update(found.tolist())
            listed = np.where(fresh, end - begin, 0)
            offsets = np.append(0, np.cumsum(listed))
            windows = codes.of(starts, starts + window).view(np.int64)[np.repeat(begin - offsets[:-1], listed) + np.arange(offsets[-1])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block.batch.column("key").to_numpy()[row], pa.int64()),
                    pa.array(first - block.first[row], pa.int32()),
                    pa.array(factor),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(windows), mask=pa.array(~fresh)),
                ],
                names=["key", "begin", "factor", "windows"],
            )

    return run


def _remover(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts, removed = [], []
            marks = block.batch.column("marks").to_pylist()
            for text, n, found in zip(block.batch.column("text").to_pylist(), block.counts.tolist(), marks, strict=True):
                words = (text or "").encode().split()
                if found:
                    edges = np.zeros(n + 1, np.int64)
                    for mark in found:
                        starts = mark["begin"] + np.array([k for k in range(64) if mark["mask"] >> k & 1])
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + window, -1)
                    words = list(compress(words, np.cumsum(edges[:n]) == 0))
                texts.append(b" ".join(words).decode())
                removed.append(n - len(words))
            columns = [*block.batch.columns[:-1], pa.array(block.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*block.batch.schema.names[:-1], "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """The rows of ``documents(doc_id, text, ...)`` with ``n_words``, ``n_removed`` and ``kept_text`` added.

    A word is removed if ``window`` consecutive words around it also start anywhere else, in the same text or
    another; all places are judged on the texts as given, so every copy goes. ``kept_text`` has the other
    words, joined by one blank. Null, empty and shorter texts lose nothing; a repeated row repeats its whole
    text. Input columns named like the added ones are replaced. ``window`` may be up to 70 words.
    """
    if not 1 <= window <= 70:
        raise ValueError("window must be from 1 to 70 words")
    added = ["n_words", "n_removed", "kept_text"]
    documents = documents.drop(*added)
    given = documents.columns
    # Other columns travel under names that none of the steps uses.
    documents = documents.toDF(*[c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(given)])
    rows = documents.withColumn("key", F.xxhash64("doc_id", "text"))
    keyed = rows.select("text", "key")
    repeated = keyed.mapInArrow(_indexer(window, False), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    places = keyed.mapInArrow(_indexer(window, True), "anchor long, key long")
    lists = places.join(repeated, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    # Whole rows are joined here, as at the end, so that one shuffle of the texts serves both.
    factors = rows.join(lists, "key").mapInArrow(_factorer(window), "key long, begin int, factor long, windows array<long>")
    # Used twice below, so texts are parsed twice from one shuffle: that takes less disk than storing all windows.

    # The filter drops nothing. Spark adds it to some uses of ``distinct`` only, and shuffles those that differ again.
    distinct = factors.where("factor IS NOT NULL").groupBy("factor").agg(F.count("*").alias("n"), F.first("windows", ignorenulls=True).alias("windows"))
    windows = distinct.select("factor", "n", F.posexplode("windows").alias("place", "window"))
    often = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    # Factors found more than once are repeated as a whole; only the windows of the others need to be looked up.
    edges = windows.where("n = 1").join(often, "window").groupBy("factor").agg(F.sum(F.expr("shiftleft(1L, place)")).alias("mask"))
    masks = distinct.where("n > 1").select("factor", F.expr("shiftrightunsigned(-1L, 64 - size(windows))").alias("mask")).union(edges)
    marks = factors.select("key", "begin", "factor").join(masks, "factor").groupBy("key")
    marks = marks.agg(F.collect_set(F.struct("begin", "mask")).alias("marks"))

    rows = rows.join(marks, "key", "left").drop("key")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    cut = rows.mapInArrow(_remover(window), f"{fields}, n_words long, n_removed long, kept_text string")
    return cut.select(*[F.col(n).alias(c) for n, c in zip(documents.columns, given)], *added)
