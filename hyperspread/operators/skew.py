"""Splitting hot keys before a shuffle join.

A hypergraph may hold one hyperedge (or node) with a large share of all rows. A
plain shuffle join sends every row of that key to one task. Here the rows of a
hot key are spread over several buckets by a hash of another column, and the
matching rows of the other side are copied into each bucket. The hot keys come
from a degree table: a key is hot when it alone holds more rows than an average
task should, so there can be no more hot keys than shuffle partitions, and the
list is small enough to travel inside the plan as a literal map.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"
# Rows that a task should sort at most. Spark sizes partitions by compressed bytes, and ids compress to little.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Hot key values of one column and the number of buckets each is split into.

    ``partitions`` is how many a join of all these rows needs, or 0 to leave that to Spark.
    """

    key: str
    buckets: dict[int, int]
    partitions: int = 0

    def bucket_count(self) -> Column:
        if not self.buckets:
            return F.lit(1)
        pairs: list[Column] = []
        for value, n in sorted(self.buckets.items()):
            pairs.extend([F.lit(value), F.lit(n)])
        return F.coalesce(F.element_at(F.create_map(*pairs), F.col(self.key)), F.lit(1))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for joining so many rows with at most ``TASK_ROWS`` in a task, or 0 if any partitioning does."""
    needed = -(-rows // TASK_ROWS)
    if needed <= spark.sparkContext.defaultParallelism:
        return 0
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt_by(table: DataFrame, key: str) -> DataFrame:
    """``table`` partitioned by ``key`` for a join on it, if it is large. Counts its rows, which is free for stored tables."""
    n = partitions_for(table.sparkSession, table.count())
    return table.repartition(n, key) if n else table


def find_hot_keys(degrees: DataFrame, key: str, count_col: str, min_rows: int = 100_000) -> HotKeys:
    """Keys of ``degrees`` whose row count exceeds one task's fair share.

    The fair share is total rows / partitions of the join (at least ``min_rows``); a
    hot key gets ceil(count / share) buckets. At most ``partitions`` keys can
    exceed the share, so the hot keys are among the ``partitions`` largest: one
    pass takes those (a bounded top-k per task) and observes the total on the
    way, and only they reach the driver. Large tables are joined in more partitions
    than Spark's setting says; if that many keys may be hot, a second pass finds the rest.
    """
    spark = degrees.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    seen = Observation()
    largest = degrees.select(key, count_col).observe(seen, F.sum(count_col).alias("t")).orderBy(F.desc(count_col), F.asc(key))
    top = largest.limit(parts).collect()
    total = seen.get.get("t") or 0
    partitions = partitions_for(spark, total)
    share = max(total // max(parts, partitions), min_rows)
    if len(top) == parts and top[-1][count_col] > share:
        top = degrees.select(key, count_col).where(F.col(count_col) > share).collect()
    buckets = {r[key]: -(-r[count_col] // share) for r in top if r[count_col] > share}
    return HotKeys(key, buckets, partitions)


def split_hot_join(
    big: DataFrame, small: DataFrame, hot: HotKeys, spread_by: str, how: str = "inner", hash_small: bool = False
) -> DataFrame:
    """``big.join(small, hot.key, how)`` with the hot keys of ``big`` split into buckets.

    ``spread_by`` is a column of ``big`` whose hash picks the bucket, so the split
    is deterministic and a recomputed task gets the same rows.
    """
    n = hot.bucket_count()
    big_b = big.withColumn(SALT, F.pmod(F.xxhash64(F.col(spread_by)), n).cast("int"))
    if hot.partitions and not hash_small:
        big_b = big_b.repartition(hot.partitions, hot.key, SALT)
    small_b = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), n - F.lit(1))))
    if hash_small:
        small_b = small_b.hint("shuffle_hash")
    return big_b.join(small_b, [hot.key, SALT], how).drop(SALT)


def join_splitting_hot(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: HotKeys | None,
    spread_by: str,
    how: str = "inner",
    hash_small: bool = False,
) -> DataFrame:
    """Join on ``key``; hot keys (if any were found) are split as in :func:`split_hot_join`.

    With ``hash_small`` the join is a shuffle hash join that builds on ``small``:
    used for fan-out joins, where every row of ``big`` meets several rows of
    ``small``. Both sides are partitioned by key, the rows of ``big`` stream
    through, and the fan-out is spread over as many tasks as ``big`` fills,
    whatever the size estimates of the two inputs say. Ask for it only if a
    partition of ``small`` is known to fit in a task's memory.
    """
    if hot is None or not hot.buckets:
        if hot is not None and hot.partitions and not hash_small:
            big = big.repartition(hot.partitions, key)
        return big.join(small.hint("shuffle_hash") if hash_small else small, key, how)
    return split_hot_join(big, small, hot, spread_by, how, hash_small)
