"""Near-duplicate vectors: products of int8 tiles with error bounds, full precision only where they leave doubt.

Random planes cut the vectors into cells of about a tile each, several times over; close vectors share a
cell in at least one of the cuts with near certainty. Within a cell all pairs are compared by products of
vectors rounded to 8 bits. The rounding error of each vector is known, and so is how far a product can
be off: most pairs are decided by it, and only the others are computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hyperspread.llm.components import connected_components
from hyperspread.llm.tiles import deal_tiles, stars
from hyperspread.session import cut_lineage

TILE = 1_024


@dataclass(frozen=True)
class Closeness:
    """The least cosine of a link, and how often a pair at exactly that cosine may be missed."""

    cosine: float = 0.95
    missed: float = 1e-6

    def cuts(self, vectors: int) -> tuple[int, int]:
        """Planes in a cut and number of cuts for a table of so many vectors."""
        planes = min(30, max(0, math.ceil(math.log2(max(vectors, 1) / TILE))))
        together = (1 - math.acos(self.cosine) / math.pi) ** planes
        return planes, 1 if together == 1 else math.ceil(math.log(self.missed) / math.log(1 - together))


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cutter(planes: int, cuts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):  # vectors of different lengths never meet
                own = batch.filter(pa.array(sizes == size))
                normals = np.random.default_rng(int(size)).standard_normal((int(size), planes * cuts))
                above = (_units(own.column("embedding")) @ normals > 0).reshape(len(own), cuts, planes)
                cells = (above << np.arange(planes)).sum(axis=2).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * cuts, pa.int32()), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*own.schema.names, "cells"])

    return run


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` have at least that cosine."""

    def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = np.abs(x).max(axis=1, keepdims=True) / 127
        whole = np.rint(x / scale).astype(np.int8)
        return whole, scale, np.linalg.norm(x - whole * scale, axis=1)

    (p, s, e), (q, t, f) = rounded(a), rounded(b)
    # Products of 8-bit numbers are exact in single precision up to 1,000 of them.
    kind = np.float32 if a.shape[1] <= 1_000 else np.float64
    about = (p.astype(kind) @ q.astype(kind).T) * s * t.T
    most_off = e[:, None] * (1 + f[None]) + f[None] + 1e-6
    linked = about - most_off >= cosine
    i, j = np.nonzero(~linked & (about + most_off >= cosine))
    for lo in range(0, len(i), 100_000):
        i_, j_ = i[lo : lo + 100_000], j[lo : lo + 100_000]
        linked[i_, j_] = np.einsum("ij,ij->i", a[i_], b[j_]) >= cosine
    return linked


def _comparer(cosine: float) -> Callable:
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, copies, strip = (tile[c].to_numpy() for c in ("rep", "copies", "strip"))
        cut = tile["cut"][0].as_py()
        units = _units(tile["embedding"].chunk(0))
        linked = linked_pairs(units, units, cosine)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if tile["lo"][0].as_py() != tile["hi"][0].as_py():
            linked &= strip[:, None] != strip[None]  # pairs of one strip have a tile of their own
        if cut:
            # A pair counts in the first cut that has it in one cell.
            cells = tile["cells"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)[:, :cut]
            i, j = np.nonzero(linked)
            for lo in range(0, len(i), 100_000):
                i_, j_ = i[lo : lo + 100_000], j[lo : lo + 100_000]
                linked[i_, j_] = (cells[i_] != cells[j_]).all(axis=1)
        links = linked @ copies
        least, other = stars(ids, linked)
        found = np.flatnonzero(links)
        return pa.table(
            {
                "src": pa.array(np.concatenate([ids[found], other]), pa.int64()),
                "dst": pa.array(np.concatenate([ids[found], least]), pa.int64()),
                "links": pa.array(np.concatenate([links[found], np.zeros(len(other), np.int64)]), pa.int64()),
            }
        )

    return run


def near_duplicate_vectors(embeddings: DataFrame, close: Closeness = Closeness()) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``embeddings(vec_id, embedding)``.

    Vectors are linked when their cosine is ``close.cosine`` or more; ``component_id`` is the smallest vec_id that
    links reach. Vectors that are null, empty or zero, or that have a null or non-finite component, stay alone,
    and so do vectors of different lengths. Equal vectors are compared once and counted as often as they
    occur. Other columns are ignored.
    """
    embedding = F.col("embedding")
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embedding.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    firsts = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    firsts = cut_lineage(firsts.withColumn("size", F.size("embedding")), "distinct-vectors")

    planes, cuts = close.cuts(firsts.count())
    schema = T.StructType([*firsts.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))])
    placed = cut_lineage(firsts.where("rep is not null").mapInArrow(_cutter(planes, cuts), schema), "cells")
    in_cell = placed.select("*", F.posexplode("cells").alias("cut", "cell"))
    keys = ["size", "cut", "cell"]
    filled = in_cell.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    met = in_cell.join(filled.select(*keys, F.ceil(F.col("n") / TILE).alias("strips")), keys)
    tiles = deal_tiles(met, "rep", "strips").groupBy(*keys, "lo", "hi")
    found = cut_lineage(tiles.applyInArrow(_comparer(close.cosine), "src long, dst long, links long"), "vector-links")

    links = found.groupBy("src").agg(F.sum("links").alias("others"))
    components = connected_components(found.where("src <> dst").select("src", "dst"))
    known = firsts.join(links, firsts["rep"] == links["src"], "left").join(components, firsts["rep"] == components["id"], "left")
    known = known.select("embedding", "copies", "others", F.coalesce("component", "rep").alias("component_id"))
    result = rows.where("usable").join(known, "embedding").select(
        "vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
