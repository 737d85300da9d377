"""Stages of the corpus pipeline on rows that share a doc_id or have none."""

import collections

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates, mix

SCHEMA = "doc_id long, text string, source string"


def test_one_copy_of_each_text_is_left(spark):
    texts = [" ".join(f"{c}{i}" for i in range(50)) for c in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    left = cut_repeated_passages(spark, drop_near_duplicates(spark, docs, ""), "")
    found = collections.Counter((r.doc_id, r.text) for r in left.collect())
    assert found == collections.Counter([(1, texts[0]), (2, texts[1]), (None, texts[2]), (3, None), (None, "")])


def test_mix_repeats_rows_without_own_doc_id_as_planned(spark):
    texts = [" ".join([c] * 10) for c in "abcd"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip([None, None, 7, 7], texts)], SCHEMA)
    found = collections.Counter(r.text for r in mix(spark, docs, "").collect())
    assert sorted(found) == texts and sorted(found.values()) == [1, 1, 2, 2]


@pytest.mark.parametrize("stage", [drop_near_duplicates, cut_repeated_passages, mix])
def test_columns_of_any_name_come_back_as_they_were(spark, stage):
    names = ["key", "marks", "row", "_row", "_1", "n_words", "n_removed", "kept_text", "copies", "size", "a b"]
    fields = ", ".join(f"`{n}` string" for n in names)
    rows = [(i, " ".join(f"{i}w{k}" for k in range(60)), "x", *(f"{i}{n}" for n in names)) for i in range(4)]
    found = stage(spark, spark.createDataFrame(rows, f"{SCHEMA}, {fields}"), "")
    assert found.columns == ["doc_id", "text", "source", *names]
    assert {tuple(r) for r in found.collect()} == set(rows)


@pytest.mark.parametrize("stage", [drop_near_duplicates, cut_repeated_passages, mix])
def test_no_rows_give_no_rows(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").collect() == []


def test_documents_with_nothing_left_are_dropped(spark):
    shared = " ".join(f"s{i}" for i in range(40))
    rows = [(1, shared, "x"), (2, f"{shared} and more", "x"), (3, "", "x"), (4, None, "x")]
    found = cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(2, "and more"), (3, ""), (4, None)}


def test_stages_in_order():
    assert [name for name, _ in STAGES] == ["quality rules", "near duplicates", "repeated passages", "source mix", "packing"]
