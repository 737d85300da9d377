"""Builders and dictionaries: split lines, adjacency lists, words, class names, genres, re-indexing."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hyperspread.functions.ranking import global_rank, seeded_key
from hyperspread.functions.text import words
from hyperspread.operators import builders as bd
from hyperspread.operators.splits import parse_split_lines
from tests.helpers import LABELS, LINES, incidence


def test_split_lines_parse_runs_of_white_space(spark):
    lines = spark.createDataFrame(
        [(0, "train", "  1 2\t\t3 "), (1, "train", ""), (2, "train", "3 3"), (3, "valid", "3"), (4, "test", " \t ")], LINES
    )
    got = sorted((r["nodeId"], r["split"]) for r in parse_split_lines(lines).collect())
    assert got == [(1, "train"), (2, "train"), (3, "train"), (3, "valid")]


def test_split_lines_reject_a_non_numeric_token(spark):
    lines = spark.createDataFrame([(0, "train", "1 2x 3")], LINES)
    with pytest.raises(Exception, match="non-numeric"):
        parse_split_lines(lines).collect()


def test_global_rank_matches_a_single_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randrange(20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(7)
    ranked = {r["id"]: r["pos"] for r in global_rank(df, [F.desc("v"), F.asc("id")], name="pos").collect()}
    expected = {i: p + 1 for p, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert ranked == expected


def test_seeded_key_depends_on_seed_and_id_only(spark):
    df = spark.range(50).withColumnRenamed("id", "nodeId")
    a = [r[0] for r in df.orderBy(seeded_key(42, "nodeId")).collect()]
    b = [r[0] for r in df.repartition(5).orderBy(seeded_key(42, "nodeId")).collect()]
    assert a == b and a != sorted(a)


def test_lists_numbered_by_owner_including_empty_ones(spark):
    lists = spark.createDataFrame(
        [("paper:b", [5, 5, 6]), ("author:a-x", []), ("paper:a", None), ("paper:c", [7])],
        "owner string, members array<bigint>",
    )
    got = sorted((r["nodeId"], r["edgeId"], r["owner"]) for r in bd.edges_from_lists(lists).collect())
    assert got == [(5, 2, "paper:b"), (5, 2, "paper:b"), (6, 2, "paper:b"), (7, 3, "paper:c")]


def test_words_are_runs_of_letters_in_any_script(spark):
    # Made-up post text with a mention, a link, digits, emoji and non-Latin letters.
    df = spark.createDataFrame([(1, "Héllo @Wörld_42!! naïve—straße 東京 🙂ok\nNEW"), (2, None), (3, "  ")], "id bigint, t string")
    got = {r["id"]: r["w"] for r in df.select("id", words("t").alias("w")).collect()}
    assert got[1] == ["héllo", "wörld", "naïve", "straße", "東京", "ok", "new"]
    assert got[2] is None and got[3] == []


def test_vocabulary_top_k_orders_by_count_then_token(spark):
    tokens = spark.createDataFrame([(1, t) for t in "b a c a b d b".split()], "textId bigint, token string")
    got = [(r["token"], r["n"], r["rank"]) for r in bd.vocabulary_topk(tokens, 3).orderBy("rank").collect()]
    assert got == [("b", 3, 1), ("a", 2, 2), ("c", 1, 3)]


def test_label_index_ignores_case_padding_and_empties(spark):
    rows = spark.createDataFrame(
        [("Positive",), ("positive ",), (" Negative",), ("",), (None,), ("Neutral",)], "sentiment string"
    )
    got = [(r["label"], r["label_index"], r["n"]) for r in bd.label_index(rows, "sentiment").orderBy("label_index").collect()]
    assert got == [("negative", 0, 1), ("neutral", 1, 1), ("positive", 2, 2)]
    wide = bd.one_hot(rows.withColumn("textId", F.monotonically_increasing_id()), "textId", "sentiment", bd.label_index(rows, "sentiment"))
    assert wide.columns == ["textId", "label_index", "y_0", "y_1", "y_2"]
    assert all(sum(r[f"y_{i}"] for i in range(3)) == (0 if r["label_index"] is None else 1) for r in wide.collect())


def test_multi_hot_genres(spark):
    movies = spark.createDataFrame(
        [(1, "Drama|comedy| Drama "), (2, "(no genres listed)"), (3, ""), (4, None), (5, "DRAMA||")],
        "movieId bigint, genres string",
    )
    got = sorted((r["movieId"], r["genre"], r["genre_index"]) for r in bd.multi_hot_labels(movies).collect())
    assert got == [(1, "comedy", 1), (1, "drama", 2), (2, "(no genres listed)", 0), (5, "drama", 2)]


def test_dense_reindex_numbers_before_dropping(spark):
    rows = incidence(spark, [(10, 500), (11, 400), (99, 450), (10, 500)])
    nodes = spark.createDataFrame([(11, 0.0), (10, 1.0), (12, 1.0)], LABELS)
    got = sorted(tuple(r) for r in bd.dense_reindex(rows, nodes).collect())
    assert got == [(10, 500, 0, 2), (10, 500, 0, 2), (11, 400, 1, 0)]


def test_attach_features_keeps_every_label_row(spark):
    labels = spark.createDataFrame([(1, 0.0), (2, float("nan"))], LABELS)
    feats = spark.createDataFrame([(1, [0.5, 1.5])], T.StructType([T.StructField("nodeId", T.LongType()), T.StructField("features", T.ArrayType(T.FloatType()))]))
    got = {r["nodeId"]: r["features"] for r in bd.attach_features(labels, feats).collect()}
    assert got == {1: [0.5, 1.5], 2: None}
