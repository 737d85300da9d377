"""Quality rules: fixed limits, then boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.llm.boosting import Forest, train
from hyperspread.llm.words import IS_SPACE, Block, StretchHashes, blocks, sorted_by_text

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Features, and how each may move the verdict: more symbols, repeated lines or repeated words never help.
FEATURES = {"n_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values of texts: which are equal to another of the same text, and which to an earlier one in some order."""
    order = sorted_by_text(row, hashes)
    same = (row[order][1:] == row[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, shared = np.zeros(len(row), bool), np.zeros(len(row), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, again


def statistics(block: Block) -> np.ndarray:
    """The columns ``COUNTS`` for each text of a block."""
    texts = len(block.offsets) - 1
    inside = ~IS_SPACE[block.data]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[block.offsets])

    breaks = np.flatnonzero(block.data == 10)
    begin = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_row = np.concatenate([np.arange(texts), np.searchsorted(block.offsets, breaks, "right") - 1])
    line_row.sort()
    last = np.append(line_row[1:] != line_row[:-1], True) if texts else np.zeros(0, bool)
    end = np.where(last, block.offsets[line_row + 1], np.append(begin[1:], 0) - 1)
    filled = np.append(0, np.cumsum(inside))
    full = filled[end] > filled[begin]
    _, earlier = _repeated(line_row[full], block.byte_hashes().of(begin[full], end[full]))

    start = block.window_starts(3)
    shared, _ = _repeated(block.row[start], StretchHashes(block.word_codes()).of(start, start + 3))
    covered = np.zeros(len(block.row), bool)
    for k in range(3):
        covered[start[shared] + k] = True
    return np.column_stack(
        [
            block.counts,
            per_text(inside & ((block.data & 0xC0) != 0x80)),
            per_text(_SYMBOL[block.data]),
            np.bincount(line_row[full][earlier], minlength=texts),
            np.bincount(block.row[covered], minlength=texts),
        ]
    )


def features(counts: np.ndarray) -> np.ndarray:
    """The columns ``FEATURES`` from the columns ``COUNTS``: counts that grow with the text become shares of its words."""
    words = np.maximum(counts[:, 0], 1).astype(float)
    return np.column_stack([counts[:, 0], *(counts[:, k] / words for k in range(1, 5))])


def _verdict(counts: np.ndarray, forest: Forest | None, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts fail the base rules, which are kept, and the trees' scores."""
    failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
    score = forest.score(features(counts)) if forest else np.ones(len(counts))
    return failed, ~failed & (score >= least), score


def _counter(forest: Forest | None, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = statistics(block)
            columns = [block.batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts.T)]
            columns += map(pa.array, _verdict(counts, forest, least))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return run


def judge_documents(documents: DataFrame, forest: Forest | None = None, least: float = 0.3) -> DataFrame:
    """Statistics and verdict for each row of ``documents(doc_id, text)``.

    Documents of under 50 words, or with more than half of their words in repeated three-word windows, fail
    the base rules. Of the others those are kept that the trees score ``least`` or more; without trees, all.
    Null and empty texts have no words and fail; repeated rows are judged alike; other columns are ignored.
    """
    counts = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"doc_id long, {counts}, base_failed boolean, kept boolean, score double"
    return documents.select("doc_id", "text").mapInArrow(_counter(forest, least), schema)


def _filter(forest: Forest | None, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.batch.filter(pa.array(_verdict(statistics(block), forest, least)[1]))

    return run


def keep_good(documents: DataFrame, forest: Forest | None = None, least: float = 0.3) -> DataFrame:
    """The rows of ``documents(text, ...)`` that :func:`judge_documents` keeps, with all their columns."""
    return documents.mapInArrow(_filter(forest, least), documents.schema)


def train_judge(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Forest | None:
    """Trees that tell quality 1 from 0 in ``labels(doc_id, quality)``, trained on at most ``most_rows`` labelled documents.

    The rows are those with the smallest hashes of doc_id, so reruns train the same trees. Rows with a null
    quality are left out. Without documents of both classes there is nothing to learn and no forest.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    found = judge_documents(documents.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi"))
    table = found.join(chosen, "doc_id").orderBy("doc_id", "quality", "word_chars").select("quality", *COUNTS).toArrow()
    classes = table["quality"].to_numpy()
    if len(np.unique(classes)) < 2:
        return None
    counts = np.column_stack([table[c].to_numpy() for c in COUNTS])
    return train(features(counts), classes, tuple(FEATURES.values()))
