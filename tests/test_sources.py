"""Dense membership rows, tagged unions and CSV sources."""

import gzip
import random

import pytest
from pyspark.sql import types as T

from hyperspread.operators import builders as bd
from hyperspread.sources import incidence_from_csv, read_latin1_texts, read_split_files, read_text_sets


def test_matrix_rows_give_one_incidence_row_per_one_cell(spark):
    rng = random.Random(7)
    matrix = {n: [rng.choice([0, 1, 1, 0, 0]) for _ in range(9)] for n in range(12)}
    matrix[12] = [0] * 9  # a node in no hyperedge
    matrix[13] = []  # an empty row
    schema = T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("membership", T.ArrayType(T.IntegerType()))])
    rows = spark.createDataFrame(list(matrix.items()), schema)
    got = sorted(tuple(r) for r in bd.edges_from_matrix_rows(rows).collect())
    want = sorted((n, e) for n, cells in matrix.items() for e, v in enumerate(cells) if v == 1)
    assert got == want


def test_tagged_union_flags_each_side(spark):
    train = spark.createDataFrame([(1, "a"), (2, "b")], "textId long, text string")
    test = spark.createDataFrame([(3, "c"), (3, "c")], "textId long, text string")
    got = sorted(tuple(r) for r in bd.tagged_union(train, test).collect())
    assert got == [(1, "a", True), (2, "b", True), (3, "c", False), (3, "c", False)]


def test_latin1_csv_with_quoted_multi_line_text(spark, scratch):
    # Made-up review texts for the test, with accented letters, a quoted comma and a line break.
    body = 'textId,text,label\n1,"caf\xe9, tr\xe8s bon",pos\n2,"line one\nline two",neg\n3,"say ""hi""",pos\n'
    path = f"{scratch}/texts.csv"
    with open(path, "wb") as f:
        f.write(body.encode("latin-1"))
    schema = T.StructType(
        [T.StructField("textId", T.LongType()), T.StructField("text", T.StringType()), T.StructField("label", T.StringType())]
    )
    got = sorted(tuple(r) for r in read_latin1_texts(spark, path, schema).collect())
    assert got == [(1, "caf\xe9, tr\xe8s bon", "pos"), (2, "line one\nline two", "neg"), (3, 'say "hi"', "pos")]


def test_incidence_from_two_csv_files(spark, scratch):
    with open(f"{scratch}/nodes.csv", "w") as f:
        f.write("business_id,stars\n0,4.5\n1,3.0\n")
    with open(f"{scratch}/edges.csv", "w") as f:
        f.write("node,user\n0,10\n1,10\n1,11\n1,11\n")
    node_schema = T.StructType([T.StructField("business_id", T.LongType()), T.StructField("stars", T.DoubleType())])
    edge_schema = T.StructType([T.StructField("node", T.StringType()), T.StructField("user", T.StringType())])
    nodes, inc = incidence_from_csv(
        spark, f"{scratch}/nodes.csv", f"{scratch}/edges.csv", node_schema, edge_schema, "node", "user"
    )
    assert nodes.count() == 2
    assert sorted(tuple(r) for r in inc.collect()) == [(0, 10), (1, 10), (1, 11), (1, 11)]
    assert inc.dtypes == [("nodeId", "bigint"), ("edgeId", "bigint")]


def test_latin1_csv_keeps_empty_strings_blanks_and_line_breaks(spark, scratch):
    # Made-up records: empty, missing and padded texts, backslashes and every kind of line break.
    train = 'textId,text,sentiment\n1,"","Neutral "\n2,,\n3," a\r\nb\rc\nd\\""e"" ","x,y"\n'
    test = 'textId,text,sentiment\n4,"\xff\\","\\n"\n'
    for name, body in (("train", train), ("test", test)):
        with open(f"{scratch}/{name}.csv", "wb") as f:
            f.write(body.encode("latin-1"))
    got = sorted(tuple(r) for r in read_text_sets(spark, f"{scratch}/train.csv", f"{scratch}/test.csv").collect())
    assert got == [
        (1, "", "Neutral ", True),
        (2, None, None, True),
        (3, ' a\r\nb\rc\nd\\"e" ', "x,y", True),
        (4, "\xff\\", "\\n", False),
    ]


def test_split_files_count_every_listed_id(spark, scratch):
    for name, body in (("train", "1 2\t3\n\n 2 \n"), ("test", "3\r\n"), ("valid", "")):
        with gzip.open(f"{scratch}/{name}.csv.gz", "wb") as f:
            f.write(body.encode())
    got = sorted(tuple(r) for r in read_split_files(spark, scratch).collect())
    assert got == [(1, "train", 1), (2, "train", 2), (3, "test", 1), (3, "train", 1)]


def test_split_files_refuse_other_tokens(spark, scratch):
    with open(f"{scratch}/train.txt", "w") as f:
        f.write("1\n2x\n")
    with pytest.raises(Exception, match="non-numeric token: 2x"):
        read_split_files(spark, scratch).collect()
