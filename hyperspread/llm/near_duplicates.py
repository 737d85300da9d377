"""Near-duplicate documents: SetSketch registers propose, the full shingle sets decide.

A document's set holds the hashes of its distinct word shingles. Its sketch has, for each of many
hash functions, the set's smallest value on an exponential scale, truncated to a whole number.
Such registers merge by taking the larger one and agree in two sketches about as often as the sets
overlap. Documents that agree in a whole band of registers meet in a bucket. There a likelihood
estimate from all registers and both set sizes discards pairs that are clearly too different, and
the others form candidate groups. Within a group, the exact overlap of full sets makes the links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.llm.components import connected_components
from hyperspread.llm.tiles import deal_tiles, stars
from hyperspread.llm.words import StretchHashes, blocks, mixed, sorted_by_text
from hyperspread.session import cut_lineage

# Registers are 16 bits wide; with this base they tell values apart that differ by a thousandth.
LOG_BASE = math.log(1.001)
TOP_REGISTER = 65_535
# log of the scale at which registers start: covers sets from one shingle to about 10^18.
LOG_SCALE = 20.0
# A sketch has this many registers, or more if a low threshold needs them.
REGISTERS = 120
# A tile has at most about this many documents, or shingles, a strip.
STRIP_DOCUMENTS = 1_024
STRIP_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Likeness:
    """What counts as near: ``percent`` of shared shingles of ``words`` words; how often a pair at exactly that may be missed.

    Bands are as long as ``REGISTERS`` allow at that rate: 20 bands of 6 registers at 85 percent, 24 of 5 at 80.
    Closer pairs are missed less often. ``slack`` is how far below the threshold an estimate may lie before the exact check
    is skipped; 0.16 is about five standard deviations with 120 registers.
    """

    percent: int = 80
    words: int = 5
    missed: float = 1e-4
    slack: float = 0.16

    def _bands(self, rows: int) -> int:
        agree = (self.percent / 100) ** rows
        return 1 if agree == 1 else math.ceil(math.log(self.missed) / math.log1p(-agree))

    @property
    def rows(self) -> int:
        """Registers in a band."""
        return max((r for r in range(1, REGISTERS + 1) if r * self._bands(r) <= REGISTERS), default=1)

    @property
    def bands(self) -> int:
        return self._bands(self.rows)

    @property
    def registers(self) -> int:
        return max(REGISTERS, self.bands * self.rows)


def shingle_sets(block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, end to end, and where each text's begin.

    A text with fewer words is one shingle; without words it has none.
    """
    codes = StretchHashes(block.word_codes(lower=True))
    start = block.window_starts(words)
    short = np.flatnonzero((block.counts > 0) & (block.counts < words))
    hashes = np.concatenate([codes.of(start, start + words), codes.of(block.first[short], block.first[short + 1])])
    row = np.concatenate([block.row[start], short])
    order = sorted_by_text(row, hashes)
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(block.offsets)))


def sketch(hashes: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """SetSketch registers of the non-empty sets ``hashes[first[i]:first[i + 1]]``, one row each."""
    out = np.empty((len(first) - 1, registers), np.uint16)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(1, registers + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    for k, seed in enumerate(seeds.tolist()):
        draws = (small ^ np.uint32(seed & 0xFFFFFFFF)) * np.uint32((seed >> 32) | 1)
        draws ^= draws >> np.uint32(15)
        draws *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(draws, first[:-1])
        value = -np.log1p(-(least + 0.5) / 2.0**32)  # exponentially distributed
        out[:, k] = np.clip(np.floor(1 + (LOG_SCALE - np.log(value)) / LOG_BASE), 0, TOP_REGISTER)
    return out


def _sketcher(like: Likeness) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, first = shingle_sets(block, like.words)
            size = np.diff(first)
            full = np.flatnonzero(size)
            digest = np.zeros((2, len(size)), np.uint64)
            bands: list = [None] * len(size)
            kept: list = [None] * len(size)
            if len(full):
                cuts = first[np.append(full, len(size))]
                digest[0, full] = np.add.reduceat(hashes, cuts[:-1])
                digest[1, full] = np.add.reduceat(mixed(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), cuts[:-1])
                registers = sketch(hashes, cuts, like.registers)
                for b, r, i in zip(_band_keys(registers, like), registers, full, strict=True):
                    bands[i], kept[i] = b, r.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    block.batch.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "registers"],
            )

    return run


def _band_keys(registers: np.ndarray, like: Likeness) -> np.ndarray:
    bands, rows = like.bands, like.rows
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None], len(registers), 0)
    by_band = registers[:, : bands * rows].reshape(len(registers), bands, rows)
    for k in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + by_band[:, :, k])
    return keys.view(np.int64)


def estimate(registers: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which pairs may overlap by ``least`` or more: the likeliest overlap given all registers and the set sizes.

    In one register the first set is ahead, the second is, or both agree, with chances that follow from
    the sizes and the overlap. The likelihood of the three counts is highest at the estimate.
    """
    n, m = registers.shape
    same = np.zeros((n, n), np.uint16)
    for k in range(m):
        same += registers[:, k, None] == registers[None, :, k]
    a, b = np.nonzero(np.triu(same >= (least - 0.1) * m, 1))
    u, v = sizes[a] / (sizes[a] + sizes[b]), sizes[b] / (sizes[a] + sizes[b])
    only_a, only_b = u - v * least, v - u * least  # chances that a or b is ahead, if the overlap is ``least``
    equal, ahead = same[a, b].astype(float), np.zeros(len(a))
    for lo in range(0, len(a), 100_000):
        ahead[lo : lo + 100_000] = (registers[a[lo : lo + 100_000]] > registers[b[lo : lo + 100_000]]).sum(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = equal / least - ahead * v / only_a - (m - ahead - equal) * u / only_b
    # The likelihood has one peak, which lies at ``least`` or above if it still rises there.
    good = (only_a > 0) & (only_b > 0) & (slope >= 0)
    may = np.zeros((n, n), bool)
    may[a[good], b[good]] = True
    return may | may.T


def _edges(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    least, other = stars(ids, linked)
    return pa.table({"src": pa.array(other, pa.int64()), "dst": pa.array(least, pa.int64())})


def _proposer(like: Likeness) -> Callable:
    def run(tile: pa.Table) -> pa.Table:
        ids, sizes = tile["doc_id"].to_numpy(), tile["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
        return _edges(ids, estimate(registers, sizes, like.percent / 100 - like.slack))

    return run


def _set_writer(like: Likeness) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, first = shingle_sets(block, like.words)
            sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            columns = [block.batch.column(c) for c in ("doc_id", "grp", "strips")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], names=["doc_id", "grp", "strips", "hashes"])

    return run


def shared_counts(sets: list[np.ndarray], columns: int = 1_024) -> np.ndarray:
    """How many elements each two of the sets share, by products of 0/1 matrices of some elements at a time."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, element, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = found[element] > 1
    number = np.cumsum(found > 1) - 1
    element, owner = number[element[often]], owner[often]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    total = np.zeros((n, n), np.float64)
    for lo in range(0, int(element[-1]) + 1 if len(element) else 0, columns):
        a, b = np.searchsorted(element, (lo, lo + columns))
        present, at = np.unique(owner[a:b], return_inverse=True)
        part = np.zeros((len(present), columns), np.float32)
        part[at, element[a:b] - lo] = 1
        total[np.ix_(present, present)] += part @ part.T
    return total


def _verifier(like: Likeness) -> Callable:
    def run(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sets = [np.frombuffer(h, np.uint64) for h in tile["hashes"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        linked = 100 * shared >= like.percent * (sizes[:, None] + sizes[None] - shared)
        np.fill_diagonal(linked, False)
        found = _edges(ids, linked)
        alone = np.full(len(found), tile["strips"][0].as_py() == 1)
        return found.append_column("final", pa.array(alone, pa.bool_()))

    return run


def near_duplicate_groups(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents(doc_id, text)``.

    Documents are linked when at least ``like.percent`` of their joint shingles are shared; A to Z count as
    a to z. ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks the row that has it.
    Texts that are null, empty or blank have no shingles and stay alone. Equal sets are compared once,
    so copies add nothing to the later steps; other columns are ignored.
    """
    found = documents.select("doc_id", "text").mapInArrow(
        _sketcher(like), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, registers binary"
    )
    found = cut_lineage(found, "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    firsts = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    firsts = cut_lineage(firsts, "distinct-sets")
    distinct = found.join(firsts.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")

    in_band = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    # Near copies meet in many bands; buckets with the same members are looked at once. The smallest and largest member tell
    # buckets of two apart exactly; larger ones also have the sum of whole 64-bit hashes.
    members = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members")]
    buckets = in_band.groupBy("bucket").agg(F.count("*").alias("n"), *members)
    buckets = buckets.where("n > 1").groupBy("n", "low", "high", "members").agg(F.min("bucket").alias("bucket"))
    buckets = buckets.select("bucket", F.ceil(F.col("n") / STRIP_DOCUMENTS).alias("strips"))
    met = in_band.join(buckets, "bucket").join(distinct.select("doc_id", "n_shingles", "registers"), "doc_id")
    tiles = deal_tiles(met, "doc_id", "strips").select("bucket", "lo", "hi", "doc_id", "n_shingles", "registers")
    proposed = tiles.groupBy("bucket", "lo", "hi").applyInArrow(_proposer(like), "src long, dst long")

    groups = cut_lineage(connected_components(proposed).withColumnRenamed("component", "grp"), "candidate-groups")
    sizes = groups.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id").groupBy("grp")
    sizes = sizes.agg(F.greatest(F.ceil(F.sum("n_shingles") / STRIP_SHINGLES), F.ceil(F.count("*") / STRIP_DOCUMENTS)).alias("strips"))
    chosen = groups.join(sizes, "grp").withColumnRenamed("id", "doc_id")
    sets = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "grp", "strips")
    sets = sets.mapInArrow(_set_writer(like), "doc_id long, grp long, strips long, hashes binary")
    tiles = deal_tiles(sets, "doc_id", "strips").select("grp", "lo", "hi", "doc_id", "hashes", "strips")
    links = tiles.groupBy("grp", "lo", "hi").applyInArrow(_verifier(like), "src long, dst long, final boolean")
    links = cut_lineage(links, "links")
    # A group of one tile has been seen whole; only the tiles of larger groups are still to be connected.
    linked = links.where("final").select(F.col("src").alias("rep"), F.col("dst").alias("component"))
    linked = linked.union(connected_components(links.where("not final")))

    joined = firsts.join(linked, "rep", "left")
    joined = joined.select(*same, F.coalesce("component", "rep").alias("component_id"))
    result = found.select("doc_id", *same).join(joined, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
