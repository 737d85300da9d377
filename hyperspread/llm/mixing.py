"""Mixing sources to target weights: capped water-filling, then seeded repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyperspread.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target, for one row per source in ``sizes(source, source_size)``.

    Sources take the weights in turn, by code point order with null last. Together they get ``share`` times
    all words by weight, but none gets over ``most`` times its own; what it leaves goes to the others by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    cap = most * F.col("source_size")
    # Sources fill up in the order of cap to weight. If those before a source are full, the rest stands at
    # ``level`` words a unit of weight; the highest such level is the one at which everything is given out.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / behind
    levels = sizes.withColumns({"weight": weight, "cap": cap}).withColumn("level", level)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17, row: str = "doc_id"
) -> DataFrame:
    """How many words the mix takes of each row of ``documents(doc_id, text, source)``.

    A source is repeated whole as often as its target allows. The rest comes from its documents in a
    seeded order, whole ones until the target is met, so that only one per source is taken in part.
    ``copies`` rounds that one document, for those who write whole texts. Null or blank texts have size 0
    and none taken; a null source is a source of its own. Equal runs agree; other columns are ignored.
    ``row`` names a column that tells rows apart where doc_id does not; the result has it too.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id")
    names = list(dict.fromkeys(["doc_id", row]))
    sized = documents.select(*names, "source", words.alias("size"), place.alias("place"))
    sized = cut_lineage(sized.withColumn("bucket", F.pmod("place", F.lit(BUCKETS))), "sizes")

    filled = sized.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    targets = source_targets(filled.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = filled.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    plan = begins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
    plan = plan.select("b.*", "source_size", "target")

    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size", row).rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bucket") == F.col("p.bucket"))
    found = ordered.alias("d").join(plan.alias("p"), same)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round("target").cast("long") - whole * F.col("source_size") - F.col("begin") - F.col("ahead")
    part = F.greatest(F.lit(0), F.least("size", left))
    return found.select(*names, "size", "source_size", "target", *_taken(whole, part))


def _taken(whole: Column, part: Column) -> list[Column]:
    size = F.col("size")
    copies = whole + F.when((part > 0) & (2 * part >= size), 1).otherwise(0)
    return [(whole * size + part).cast("long").alias("taken"), copies.cast("int").alias("copies")]
