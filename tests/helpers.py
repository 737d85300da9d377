"""Small helpers for building test tables and reading results."""

from collections import defaultdict

from pyspark.sql import types as T

INCIDENCE = T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("edgeId", T.LongType())])
SIGNAL = T.StructType(
    [
        T.StructField("nodeId", T.LongType()),
        T.StructField("nodeProperty", T.DoubleType()),
        T.StructField("training_set", T.BooleanType()),
    ]
)
VALUES = T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("nodeProperty", T.DoubleType())])
LABELS = T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("label", T.DoubleType())])
LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("split", T.StringType()), T.StructField("line", T.StringType())]
)


def incidence(spark, pairs):
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], INCIDENCE)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def half_layer(rows, scores, key):
    """Means of ``scores[k][c]`` over all rows of each node (``key`` 0) or hyperedge (1); repeats count, absent is 0."""
    sums, counts = defaultdict(lambda: defaultdict(float)), defaultdict(int)
    for row in rows:
        counts[row[key]] += 1
        for c, s in scores.get(row[1 - key], {}).items():
            sums[row[key]][c] += s
    return {k: {c: s / counts[k] for c, s in cells.items()} for k, cells in sums.items()}


def plain_layer(rows, scores):
    """Class scores of nodes after one more layer, in plain Python."""
    return half_layer(rows, half_layer(rows, scores, 1), 0)


def plain_ranking(cells):
    """Classes with a positive score, best first: to 9 decimals, ties to the smaller class."""
    return [c for _, c in sorted((-round(s, 9), c) for c, s in cells.items() if s > 0)]
