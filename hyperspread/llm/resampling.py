"""Importance resampling: draw the documents whose word sequences look most like a target collection's.

Features are runs of up to ``longest`` words, counted in hashed buckets. Texts are normalised once, so that
single blanks separate their words, and running CRCs are kept for every position. The CRC of any run of
words then follows from the CRCs before and after it: over GF(2), appending n bytes to the part before the
run shifts its CRC by a linear map that depends on n alone, so that part can be taken out again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.functions.ranking import global_rank
from hyperspread.llm.words import blocks
from hyperspread.session import cut_lineage

_REVERSED_POLYNOMIAL = 0xEDB88320
_ALL = np.uint32(0xFFFFFFFF)
_LOW = np.uint32(0xFF)


@dataclass(frozen=True)
class Target:
    """How documents are drawn: ``percent`` of those with at least ``least_words`` words, by features in ``buckets``."""

    longest: int = 1
    buckets: int = 10_000
    percent: int = 10
    least_words: int = 20
    seed: int = 2024


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(_REVERSED_POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


_BYTES = _byte_table()


def _applied(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map, given by its values for each of the four bytes, applied to CRCs."""
    out = tables[0][crc & _LOW]
    for i in range(1, 4):
        out = out ^ tables[i][crc >> np.uint32(8 * i) & _LOW]
    return out


def _shift_maps(bits: int) -> list[np.ndarray]:
    """The maps that append 1, 2, 4, ... zero bytes."""
    each = np.arange(256, dtype=np.uint32)
    parts = np.stack([each << np.uint32(8 * i) for i in range(4)])
    maps = [_BYTES[parts & _LOW] ^ parts >> np.uint32(8)]
    while len(maps) < bits:
        maps.append(_applied(maps[-1], maps[-1]))
    return maps


_SHIFTS = _shift_maps(40)


def _short_shifts() -> np.ndarray:
    """The maps that append 0 to 63 zero bytes, for each of a CRC's four bytes."""
    maps = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])]
    while len(maps) < 64:
        maps.append(_applied(_SHIFTS[0], maps[-1]))
    return np.stack(maps, axis=1).reshape(4, -1)


_SHORT = _short_shifts()


def shifted(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The CRCs after so many zero bytes."""
    for bit in range(6, int(count.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(count >> bit & 1)
        crc = crc.copy()
        crc[chosen] = _applied(_SHIFTS[bit], crc[chosen])
    row = (count & 63) << 8
    return _SHORT[0][row | (crc & _LOW)] ^ _SHORT[1][row | (crc >> np.uint32(8) & _LOW)] ^ _SHORT[2][
        row | (crc >> np.uint32(16) & _LOW)
    ] ^ _SHORT[3][row | crc >> np.uint32(24)]


def running_crcs(data: np.ndarray) -> np.ndarray:
    """Plain CRC-32 remainders (from 0, not inverted) of the first 0, 1, 2, ... bytes of ``data``.

    The bytes are cut in strips that are read side by side; a first reading finds where each strip starts.
    """
    if not len(data):
        return np.zeros(1, np.uint32)
    length = math.isqrt(len(data) - 1) + 1
    strips = -(-len(data) // length)
    padded = np.zeros(strips * length, np.uint8)
    padded[: len(data)] = data
    columns = np.ascontiguousarray(padded.reshape(strips, length).T)
    crc = np.zeros(strips, np.uint32)
    for column in columns:
        crc = _BYTES[(crc ^ column) & _LOW] ^ crc >> np.uint32(8)
    span = 1
    while span < strips:  # each strip's end takes in twice as many strips before it
        crc[span:] ^= shifted(crc[:-span], np.full(strips - span, length * span))
        span *= 2
    out = np.empty((length, strips), np.uint32)
    crc = np.append(np.uint32(0), crc[:-1])
    for i, column in enumerate(columns):
        crc = out[i] = _BYTES[(crc ^ column) & _LOW] ^ crc >> np.uint32(8)
    return np.concatenate([np.zeros(1, np.uint32), out.T.ravel()[: len(data)]])


def crcs_between(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch, as zlib gives it, from the running CRCs alone."""
    return shifted(running[start] ^ _ALL, end - start) ^ running[end] ^ _ALL


_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0") : ord("9") + 1] = _IS_WORD[ord("A") : ord("Z") + 1] = _IS_WORD[ord("a") : ord("z") + 1] = _IS_WORD[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_runs(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and CRC-32 of each run of up to ``longest`` words, and the words of each text.

    Words are runs of letters, digits and other characters beyond ASCII; A to Z count as a to z.
    """
    inside = _IS_WORD[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    first = inside & ~before
    # One blank before each word, then its bytes.
    at = np.cumsum(inside) - 1 + np.cumsum(first)
    plain = np.full(int(at[-1]) + 1 if len(at) else 0, ord(" "), np.uint8)
    plain[at[inside]] = _LOWER[data[inside]]
    begin = np.flatnonzero(first)
    text = np.searchsorted(offsets, begin, "right") - 1
    start = at[begin]
    end = np.append(start[1:] - 1, len(plain))[: len(start)]
    running = running_crcs(plain)
    texts, crcs = [text], [crcs_between(running, start, end)]
    for more in range(1, longest):
        same = np.flatnonzero(text[:-more] == text[more:])
        texts.append(text[same])
        crcs.append(crcs_between(running, start[same], end[same + more]))
    return np.concatenate(texts), np.concatenate(crcs), np.bincount(text, minlength=len(offsets) - 1)


def _counter(target: Target) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(target.buckets, np.int64)
        for block in blocks(batches):
            _, crcs, _ = word_runs(block.data, block.offsets, target.longest)
            counts += np.bincount(crcs % np.uint32(target.buckets), minlength=target.buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, target: Target) -> np.ndarray:
    """How many features of all ``texts(text)`` fall in each bucket. Tasks add up first, so a row a bucket leaves each."""
    counted = texts.select("text").mapInArrow(_counter(target), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(target.buckets, np.int64)
    for row in counted.collect():  # at most one row a bucket
        counts[row.bucket] = row.n
    return counts


def gains(wanted: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Thousandths of log odds, rounded down, that a feature of each bucket comes from the wanted texts, not those held."""
    buckets = len(wanted)
    odds = (wanted + 1.0) * float(held.sum() + buckets) / ((held + 1.0) * float(wanted.sum() + buckets))
    return np.array([math.floor(1000 * math.log(x)) for x in odds], np.int64)


def _weigher(target: Target, gain: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, crcs, words = word_runs(block.data, block.offsets, target.longest)
            features = np.bincount(text, minlength=len(words))
            # Sums of whole numbers far below 2^53, so they are exact.
            total = np.bincount(text, gain[crcs % np.uint32(target.buckets)], minlength=len(words)).astype(np.int64)
            columns = [pa.array(c, pa.int64()) for c in (words, features, total // np.maximum(features, 1))]
            yield pa.RecordBatch.from_arrays([block.batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(documents: DataFrame, wanted: DataFrame, target: Target = Target()) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of each row of ``documents(doc_id, text)``.

    ``weight`` is the mean gain of the document's features: how much more frequent they are in ``wanted(text)`` than
    in all documents. ``score`` adds noise that depends on the seed and doc_id alone, so that the highest scores are a
    draw without replacement in proportion to the weights' exponentials. ``rank`` numbers the drawn documents from 1,
    ties by doc_id; it is null for the others. A text without words (or a null one) has weight 0 and is not drawn
    unless ``least_words`` is 0. Rows with a null doc_id all get the noise of an empty id; other columns are ignored.
    """
    gain = gains(bucket_counts(wanted, target), bucket_counts(documents, target))
    schema = "doc_id long, n_words long, n_features long, weight long"
    weighed = documents.select("doc_id", "text").mapInArrow(_weigher(target, gain), schema)
    name = F.concat(F.lit(f"{target.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = cut_lineage(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "weighed")
    large = F.col("n_words") >= target.least_words
    drawn = target.percent * scored.where(large).count() // 100
    ranked = global_rank(scored.where(large), [F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).union(scored.where(~large).select(*columns, F.lit(None).cast("long").alias("rank")))
