"""Placing documents in shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack weighs as much as its shards together, and a region as much as its racks."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> tuple[Shard, ...]:
    """``shards`` equal shards, numbered from 0, filling racks and regions in turn."""
    return tuple(Shard(n // (per_rack * racks), n // per_rack % racks, n) for n in range(shards))


def grown(tree: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """The tree with one more shard, in a region of its own, so that documents move into that shard only."""
    return (*tree, Shard(max(s.region for s in tree) + 1, 0, max(s.number for s in tree) + 1, weight))


def shard_of(key: Column, tree: tuple[Shard, ...]) -> Column:
    """The shard number for ``key``, decided by the key and the tree alone.

    At each level the branch with the lowest draw wins: an exponential draw, hashed from the key and
    the branch, divided by the branch's weight. When a weight changes, only that branch's draw does,
    so keys move into or out of that branch and stay where they are in all others.
    """
    branches: dict[str, dict[str, float]] = {}
    for s in tree:
        path = ["", f"{s.region}", f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"]
        for above, below in zip(path, path[1:]):
            level = branches.setdefault(above, {})
            level[below] = level.get(below, 0.0) + s.weight
    pairs = []
    for above, level in branches.items():
        options = [F.struct(F.lit(below).alias("path"), F.lit(float(w)).alias("weight")) for below, w in level.items()]
        pairs += [F.lit(above), F.array(*options)]
    choices = F.create_map(*pairs)

    def draw(branch: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, branch["path"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / branch["weight"]).alias("draw"), branch["path"].alias("path"))

    at = F.lit("")
    for _ in range(3):
        at = F.array_min(F.transform(F.element_at(choices, at), draw))["path"]
    return F.split_part(at, F.lit("/"), F.lit(-1)).cast("int")


def place_documents(documents: DataFrame, tree: tuple[Shard, ...]) -> DataFrame:
    """One row for each row of ``documents(doc_id, text)``: its shard, its slot there and its shard in the grown tree.

    ``size`` is the text's length in UTF-8 bytes plus one. Slots of a shard run from 0 without gaps, in
    an order that hashes of doc_id give. A null text counts as empty; rows with equal or null doc_id share
    a shard and get slots of their own. Other columns are ignored.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    bucket = F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(parts)).alias("bucket")
    shard = shard_of(F.col("doc_id"), tree).alias("shard")
    # A shard's rows are numbered in buckets, each from where the buckets before it end.
    filled = documents.select(shard, bucket).groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard,
        bucket,
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    slot = F.col("begin") + F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1
    columns = ["doc_id", "size", "text_crc32", "law", "shard", slot.cast("long").alias("slot"), "grown_shard"]
    return placed.join(starts, ["shard", "bucket"]).select(*columns)
