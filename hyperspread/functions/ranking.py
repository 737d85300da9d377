"""Ranking helpers: global positions, seeded orders and score rounding."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyperspread.session import cut_lineage

# Scores are compared after rounding to this many decimals, so that sums that
# differ only in floating-point order rank the same; ties go to the smaller id.
SCORE_DIGITS = 9


def rounded(score: Column | str) -> Column:
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, SCORE_DIGITS)


def seeded_key(seed: int, key: Column | str) -> Column:
    """A reproducible pseudo-random sort key: md5 of ``'<seed>:<key>'``.

    It depends only on the seed and the key, so every cluster and every rerun
    orders the same rows the same way (unlike ``rand``).
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", base: int = 1) -> DataFrame:
    """Add ``name`` = position of each row in the total order ``order`` (``base``, ``base``+1, ...).

    ``order`` must be a total order (end it with a unique key) so positions are
    well defined. The rows are range-partitioned and sorted in parallel; each row
    takes its position inside its partition plus the row count of all earlier
    partitions. Only one count per partition reaches the driver, so nothing
    unbounded is collected and no single task sees all rows. The sorted rows are
    checkpointed first, so the counts and the positions come from the same data.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    placed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_gr_part", F.spark_partition_id())
        .withColumn("_gr_id", F.monotonically_increasing_id())
    )
    placed = cut_lineage(placed)
    counts = {r["_gr_part"]: r["_gr_n"] for r in placed.groupBy("_gr_part").agg(F.count("*").alias("_gr_n")).collect()}
    sums = accumulate((counts.get(part, 0) for part in range(max(counts, default=0))), initial=0)
    # One constant array, in which a row finds its partition's offset at once; a join would hide the table's size from the planner.
    offsets = F.split(F.lit(",".join(map(str, sums))), ",").cast("array<long>")
    # monotonically_increasing_id keeps the partition index in the upper 31 bits
    # and the row number inside the partition in the lower 33 bits.
    within = F.col("_gr_id") - F.shiftleft(F.col("_gr_part").cast("long"), 33)
    return placed.select(*cols, (F.get(offsets, F.col("_gr_part")) + within + F.lit(base)).alias(name))
