"""Column names, table schemas and the checks every operator runs at plan time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NODE = "nodeId"
EDGE = "edgeId"
PROP = "nodeProperty"
TRAIN = "training_set"
EDGE_PROP = "edgeProperty"
TARGET = "target"
SCORE = "score"

# Explicit schemas of the input tables the jobs read (no inference).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "memberships": T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("edgeId", T.LongType())]),
    "node_labels": T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("label", T.DoubleType())]),
    "split_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("split", T.StringType()), T.StructField("line", T.StringType())]
    ),
    "node_signal": T.StructType(
        [
            T.StructField("nodeId", T.LongType()),
            T.StructField("nodeProperty", T.DoubleType()),
            T.StructField("training_set", T.BooleanType()),
        ]
    ),
    "links": T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())]),
    "cite_lists": T.StructType(
        [T.StructField("owner", T.StringType()), T.StructField("members", T.ArrayType(T.LongType()))]
    ),
    "node_features": T.StructType(
        [T.StructField("nodeId", T.LongType()), T.StructField("features", T.ArrayType(T.FloatType()))]
    ),
    "ratings": T.StructType(
        [
            T.StructField("userId", T.LongType()),
            T.StructField("movieId", T.LongType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "movies": T.StructType(
        [T.StructField("movieId", T.LongType()), T.StructField("title", T.StringType()), T.StructField("genres", T.StringType())]
    ),
    "short_texts": T.StructType(
        [
            T.StructField("textId", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("sentiment", T.StringType()),
            T.StructField("train_set", T.BooleanType()),
        ]
    ),
    "arrivals": T.StructType(
        [
            T.StructField("arrival_id", T.LongType()),
            T.StructField("nodeId", T.LongType()),
            T.StructField("members", T.ArrayType(T.LongType())),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("label", T.DoubleType()),
        ]
    ),
}


def require_columns(df: DataFrame, *names: str, what: str = "input") -> None:
    """Raise ``ValueError`` when ``df`` lacks any of ``names`` (checked without running a job)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} must have column(s) {', '.join(missing)}; has {', '.join(df.columns)}")
