"""Hard negatives: rows of another label that score a little lower against an anchor than its positives do.

All rows are stored in blocks along a Hilbert curve, so that a block holds vectors of similar direction. For each
block the least and greatest value of every dimension are known. Interval arithmetic turns them into bounds for
the product of an anchor with any row of the block, and only blocks that may hold a row in one of the anchor's
windows are read for it. The bounds never lose a row; how many blocks they spare depends on the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyperspread.functions.ranking import global_rank
from hyperspread.session import cut_lineage

# Rows in a block, searches in a group and blocks in a map of zones: a task holds one of each at a time.
BLOCK = 4_096
# Searches compared with a block at once.
STRIP = 512


@dataclass(frozen=True)
class Mining:
    """Positives for each anchor, negatives for each positive, and the window for the negatives' scores.

    A negative scores between ``least`` and ``most`` percent of its positive. Components are multiplied by
    ``scale`` and rounded down first, so that scores are whole numbers and ties are exact.
    """

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    scale: int = 256


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def hilbert_keys(cells: np.ndarray, bits: int = 2) -> np.ndarray:
    """Position along a Hilbert curve of each row of ``cells``, one coordinate of ``bits`` bits a column, as bytes."""
    x = cells.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for axis in x:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low).astype(np.uint8)
            x[0] ^= np.where(turned, low, swap).astype(np.uint8)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= flip
    planes = [x >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells are above or below zero and the vector's own mean distance from it, so that only directions matter."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            vectors = _matrix(own.column("vector"), len(own))
            far = np.abs(vectors) > np.abs(vectors).mean(axis=1, keepdims=True) if size else vectors > 0
            keys = hilbert_keys(np.where(vectors >= 0, 2 + far, 1 - far)) if size else np.zeros((len(own), 0), np.uint8)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array([k.tobytes() for k in keys], pa.binary())], names=[*own.schema.names, "key"])


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a batch: its rows, labels and the range of every dimension."""
    for batch in batches:
        if not len(batch):
            continue
        where = np.stack([batch.column("size").to_numpy(), batch.column("block").to_numpy()])
        starts = np.flatnonzero(np.append(True, (where[:, 1:] != where[:, :-1]).any(axis=0)))
        for lo, hi in zip(starts, np.append(starts[1:], len(batch))):
            own = batch.slice(lo, hi - lo)
            vectors, labels = _matrix(own.column("vector"), len(own)), own.column("label").to_numpy()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "size": int(where[0, lo]), "block": int(where[1, lo]), "n": len(own),
                        "first_label": int(labels.min()), "last_label": int(labels.max()),
                        "low": vectors.min(axis=0), "high": vectors.max(axis=0),
                    }
                ],
                schema=_ZONE_ARROW,
            )


_ZONE = "size int, block long, n long, first_label long, last_label long, low array<double>, high array<double>"
_ZONE_ARROW = pa.schema(
    [("size", pa.int32()), *((c, pa.int64()) for c in ("block", "n", "first_label", "last_label")), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
)


def blocks_needed(searches: pa.Table, zones: pa.Table, k: int, same: bool) -> np.ndarray:
    """Which zones may hold one of the ``k`` best rows of any search.

    A zone is spared if no product with its rows can lie in the window, or if zones that lie in it as a whole
    have more than ``k`` rows that all score higher.
    """
    vectors = _matrix(searches["vector"], len(searches))
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    low, high = (_matrix(zones[c], len(zones)).T for c in ("low", "high"))
    n, first, last = (zones[c].to_numpy() for c in ("n", "first_label", "last_label"))
    needed = np.zeros(len(zones), bool)
    for lo in range(0, len(searches), STRIP):
        part = slice(lo, lo + STRIP)
        label, least, most = (searches[c].to_numpy()[part, None] for c in ("label", "least", "most"))
        floor, ceiling = up[part] @ low + down[part] @ high, up[part] @ high + down[part] @ low
        among, only = (first <= label) & (label <= last), (first == label) & (label == last)
        some, every = (among, only) if same else (~only, ~among)
        inside = np.where(every & (floor >= least) & (ceiling <= most), floor, -np.inf)
        order = np.argsort(-inside, axis=1)
        enough = (np.cumsum(n[order], axis=1) > k).argmax(axis=1)[:, None]
        reached = np.take_along_axis(inside, np.take_along_axis(order, enough, axis=1), axis=1)
        if n.sum() <= k:
            reached[:] = -np.inf
        needed |= (some & (ceiling >= np.maximum(least, reached)) & (floor <= most)).any(axis=0)
    return needed


def _chooser(k: int, same: bool) -> Callable:
    def run(searches: pa.Table, zones: pa.Table) -> pa.Table:
        schema = pa.schema([("size", pa.int32()), ("chunk", pa.int64()), ("block", pa.int64())])
        if not len(searches) or not len(zones):
            return schema.empty_table()
        found = np.unique(zones["block"].to_numpy()[blocks_needed(searches, zones, k, same)])
        size, chunk = searches["size"][0].as_py(), searches["chunk"][0].as_py()
        return pa.table([np.full(len(found), size), np.full(len(found), chunk), found], schema=schema)

    return run


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, the first columns among equal ones."""
    scores = np.where(allowed, scores, -np.inf)
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero((scores >= least) & allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


_FOUND = [("search", pa.int64()), ("vec_id", pa.int64()), ("place", pa.int64()), ("score", pa.float64())]


def _searcher(k: int, same: bool) -> Callable:
    def run(searches: pa.Table, rows: pa.Table) -> pa.Table:
        schema = pa.schema(_FOUND)
        if not len(searches) or not len(rows):
            return schema.empty_table()
        rows = rows.sort_by([("vec_id", "ascending"), ("place", "ascending")])
        vectors, others = _matrix(searches["vector"], len(searches)), _matrix(rows["vector"], len(rows)).T
        labels, places = rows["label"].to_numpy(), rows["place"].to_numpy()
        found = []
        for lo in range(0, len(searches), STRIP):
            part = slice(lo, lo + STRIP)
            own, label, least, most = (searches[c].to_numpy()[part, None] for c in ("place", "label", "least", "most"))
            scores = vectors[part] @ others
            allowed = ((labels == label) == same) & (places != own) & (scores >= least) & (scores <= most)
            row, column = best(scores, allowed, k)
            picked = rows.select(["vec_id", "place"]).take(column)
            found.append(pa.table([searches["search"].to_numpy()[lo + row], *picked.columns, scores[row, column]], schema=schema))
        return pa.concat_tables(found)

    return run


def _highest(rows: DataFrame, zones: DataFrame, searches: DataFrame, k: int, same: bool) -> DataFrame:
    """``(search, vec_id, score, rank)``: the ``k`` highest scores in each search's window, ties by vec_id.

    ``searches(search, place, size, label, vector, least, most)`` look among rows of the same label, or of others.
    """
    searches = searches.withColumn("chunk", F.floor(F.col("search") / BLOCK))
    last = searches.agg(F.max("chunk").alias("chunk")).first().chunk
    maps = zones.agg(F.max(F.floor(F.col("block") / BLOCK)).alias("map")).first().map
    if last is None or maps is None:
        last = maps = -1  # nothing to search, or nothing to search among
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long"))) if n >= 0 else F.explode(F.array().cast("array<long>"))
    # Every search meets the map of zones, which has a row a block; only the blocks chosen there meet it in full.
    left = searches.withColumn("map", upto(maps)).groupBy("size", "chunk", "map")
    right = zones.withColumn("map", F.floor(F.col("block") / BLOCK)).withColumn("chunk", upto(last)).groupBy("size", "chunk", "map")
    needed = cut_lineage(left.cogroup(right).applyInArrow(_chooser(k, same), "size int, chunk long, block long"), "needed-blocks")

    keys = ["size", "chunk", "block"]
    left = searches.join(needed, ["size", "chunk"]).groupBy(*keys)
    right = rows.join(needed, ["size", "block"]).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_searcher(k, same), "search long, vec_id long, place long, score double")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id", "place")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("place")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows where ``is_anchor`` holds.

    ``embeddings(vec_id, embedding, label)`` are the rows to search, anchors included. An anchor's positives are the
    other rows of its label with the highest scores; for each, the highest scores of other labels within the
    window follow. Ties go to the smaller vec_id. Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part; vectors of different lengths never meet. A repeated row is a row of its own. Scores
    are exact up to 2^46. Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    usable &= ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * mining.scale).cast("double"))
    rows = embeddings.where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("embedding").alias("size"), vector.alias("vector"), is_anchor.alias("anchor")
    )
    schema = "vec_id long, label long, size int, vector array<double>, anchor boolean, key binary"
    order = [F.asc(c) for c in ("size", "label", "key", "vec_id")]
    rows = global_rank(rows.mapInArrow(_add_keys, schema), order, name="place", base=0).drop("key")
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK))
    zones = cut_lineage(rows.select("size", "block", "label", "vector").mapInArrow(_zones, _ZONE), "zones")

    anchors = cut_lineage(global_rank(rows.where("anchor"), [F.asc("place")], name="search", base=0), "anchors")
    rows = rows.select("size", "block", "label", "vec_id", "place", "vector")
    anywhere = [F.lit(-float("inf")).alias("least"), F.lit(float("inf")).alias("most")]
    shared = ["place", "size", "label", "vector"]
    positives = _highest(rows, zones, anchors.select("search", *shared, *anywhere), mining.positives, same=True)

    named = anchors.select(F.col("search").alias("anchor"), F.col("vec_id").alias("anchor_id"), *shared)
    found = positives.select(F.col("search").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    pairs = found.join(named, "anchor").withColumn("search", F.col("anchor") * mining.positives + F.col("rank") - 1)
    pairs = cut_lineage(pairs.drop("rank"), "positives")
    window = [(F.col("positive_score") * percent / 100).alias(name) for name, percent in (("least", mining.least), ("most", mining.most))]
    negatives = _highest(rows, zones, pairs.select("search", *shared, *window), mining.negatives, same=False)
    return negatives.join(pairs, "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"),
    )
