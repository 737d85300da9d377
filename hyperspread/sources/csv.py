"""Read node and incidence tables held as CSV files, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hyperspread.operators.builders import tagged_union
from hyperspread.schema import EDGE, NODE

TEXTS = "textId long, text string, sentiment string"
# Stands for a missing value while Latin-1 files are parsed: a character that no such file can hold.
NO_VALUE = "\u2400"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    encoding: str = "UTF-8",
    multi_line: bool = False,
    null_value: str = "",
) -> DataFrame:
    """Scan CSV files with a header and a declared schema (no inference pass).

    ``multi_line`` allows quoted fields that span lines, as in free-text
    columns; such files are read whole per file rather than split, so keep them
    as many moderate files rather than one large one.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_latin1_texts(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Text tables in ISO-8859-1 with quoted, possibly multi-line fields.

    An empty field is null without quotes and an empty string with them.
    """
    return read_csv(spark, path, schema, sep=sep, encoding="ISO-8859-1", multi_line=True, null_value=NO_VALUE)


def read_text_sets(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """``textId, text, sentiment, train_set``: the records of the training and the test files, as the files hold them."""
    return tagged_union(read_latin1_texts(spark, train_path, TEXTS), read_latin1_texts(spark, test_path, TEXTS))


def incidence_from_csv(
    spark: SparkSession,
    nodes_path: str,
    edges_path: str,
    node_schema: StructType,
    edge_schema: StructType,
    node_col: str,
    edge_col: str,
) -> tuple[DataFrame, DataFrame]:
    """A node table and an incidence table from two CSV files.

    Returns ``(nodes, incidence)``: the node rows as read, and ``nodeId, edgeId``
    rows cast to long ids from the named columns of the incidence file.
    """
    nodes = read_csv(spark, nodes_path, node_schema)
    edges = read_csv(spark, edges_path, edge_schema)
    incidence = edges.select(F.col(node_col).cast("long").alias(NODE), F.col(edge_col).cast("long").alias(EDGE))
    return nodes, incidence
