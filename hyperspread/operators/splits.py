"""Split index lines and the labelled-split table evaluation runs on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.schema import NODE, require_columns


def _listed_ids(lines: DataFrame) -> DataFrame:
    """``nodeId, split``: one row for each id in a line, repeats kept.

    Lines split on runs of white space; blank lines give nothing. A token that is
    not a decimal id fails the job (``raise_error``) instead of being skipped.
    """
    require_columns(lines, "split", "line", what="split lines")
    tokens = lines.select("split", F.explode(F.split(F.trim(F.col("line")), r"\s+")).alias("tok")).filter(
        F.col("tok") != F.lit("")
    )
    node = F.when(F.col("tok").rlike(r"^[0-9]+$"), F.col("tok").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("split line holds a non-numeric token: "), F.col("tok")))
    )
    return tokens.select(node.cast("long").alias(NODE), "split")


def parse_split_lines(lines: DataFrame) -> DataFrame:
    """``nodeId, split``: one row per distinct node id listed in a line of that split."""
    return _listed_ids(lines).distinct()


def count_split_ids(lines: DataFrame) -> DataFrame:
    """``nodeId, split, n``: how often the lines of a split list each node id."""
    return _listed_ids(lines).groupBy(NODE, "split").agg(F.count(F.lit(1)).alias("n"))


def labelled_splits(split_table: DataFrame, labels: DataFrame) -> DataFrame:
    """``nodeId, label, split``: split pairs of nodes known to the label table (NaN labels kept)."""
    require_columns(labels, NODE, "label", what="node labels")
    return split_table.join(labels.select(NODE, "label"), NODE).select(NODE, "label", "split")
