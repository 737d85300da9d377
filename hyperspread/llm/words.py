"""Words and hashed word sequences of whole texts, computed for a block of texts at a time.

A word is a maximal run of characters other than the blank and the control characters 9 to 13, as
UTF-8 bytes. Hashes are 64-bit and depend on the bytes alone, so every task and every rerun agrees.
They come from prefix sums over the block (a polynomial in an odd base, which has an inverse), so
the hash of any stretch costs two lookups, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in blocks of about this many bytes, which bounds a task's memory; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser); a bijection."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def sorted_by_text(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order that sorts by text, then by value. Texts of a block are few, so that their numbers sort by digits."""
    order = np.argsort(values)
    small = row[order].astype(np.uint16 if not len(row) or row.max() < 1 << 16 else np.int64)
    return order[np.argsort(small, kind="stable")]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand and kept by the process."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


class StretchHashes:
    """Hashes of arbitrary stretches of a sequence of 64-bit codes; equal stretches have equal hashes."""

    def __init__(self, codes: np.ndarray, powers: _Powers = _word_powers):
        up, self.down = powers.upto(len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


@dataclass
class Block:
    """Some whole texts of a batch with their words; ``row`` and ``first`` count texts from the block's first."""

    batch: pa.RecordBatch  # the block's rows with all their columns
    data: np.ndarray  # UTF-8 bytes of the texts, end to end
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray  # of each word in data
    end: np.ndarray
    row: np.ndarray  # the text a word is in
    first: np.ndarray  # text i has the words first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def byte_hashes(self, lower: bool = False) -> StretchHashes:
        return StretchHashes((_LOWER_CODES if lower else _BYTE_CODES)[self.data], _byte_powers)

    def word_codes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit code for each word; with ``lower``, A to Z count as a to z."""
        return self.byte_hashes(lower).of(self.start, self.end)

    def window_starts(self, size: int) -> np.ndarray:
        """The words at which ``size`` consecutive words of one text start."""
        if len(self.row) < size:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.row[: len(self.row) - size + 1] == self.row[size - 1 :])


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole texts. A null text has no words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at, data = _buffers(pc.fill_null(batch.column(column), ""))
        lo = 0
        while lo < len(at) - 1:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + block_bytes, "right")) - 1)
            yield _block(batch.slice(lo, hi - lo), data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo])
            lo = hi


def _block(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Block:
    inside = ~IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Block(batch, data, offsets, start, end, row, np.searchsorted(row, np.arange(len(offsets))))
