"""Input checks: non-binary signals and references to unknown nodes, hyperedges or items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.schema import NODE, PROP, require_columns


def binary_problems(signals: DataFrame, quarantine: str | None = None, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split signals into (valid, bad): bad rows are null (problem 'null') or not 0/1, NaN included ('not_binary').

    With ``quarantine`` the bad rows are written there (overwritten on rerun) and
    the returned bad table reads them back. With ``strict`` the job fails when any
    row is bad.
    """
    require_columns(signals, NODE, PROP, what="node signals")
    prop = F.col(PROP)
    is_bad = prop.isNull() | F.isnan(prop) | ~prop.isin(0.0, 1.0)
    problem = F.when(prop.isNull(), F.lit("null")).otherwise(F.lit("not_binary"))
    bad = signals.filter(is_bad).select(NODE, PROP, problem.alias("problem"))
    valid = signals.filter(~is_bad)
    if quarantine is not None:
        bad.write.mode("overwrite").parquet(quarantine)
        bad = signals.sparkSession.read.parquet(quarantine)
    if strict:
        first = bad.limit(1).collect()
        if first:
            raise ValueError(f"node signals are not binary, e.g. nodeId={first[0][NODE]} ({first[0]['problem']})")
    return valid, bad


def count_unknown(rows: DataFrame, key: str, known: DataFrame, known_key: str | None = None) -> DataFrame:
    """One-row table ``n``: rows of ``rows`` whose ``key`` is not among ``known``'s keys."""
    keys = known.select(F.col(known_key or key).alias(key)).distinct()
    return rows.join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("n"))
