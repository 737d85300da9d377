"""From a raw document table to packed training sequences, in five stages.

Each stage takes the documents that the stage before it left and returns documents with the same
columns; the last one returns the place of every piece of text in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.llm.jobs import tokenizer_path
from hyperspread.llm.mixing import mix_sources
from hyperspread.llm.near_duplicates import near_duplicate_groups
from hyperspread.llm.packing import pack_documents
from hyperspread.llm.quality import keep_good, train_judge
from hyperspread.llm.repeats import remove_repeats
from hyperspread.session import cut_lineage
from hyperspread.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the trees are trained on the labelled documents of ``sf_dir``."""
    judge = train_judge(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return keep_good(docs, judge)


def _numbered(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with only the ``used`` columns under their own names, so that a stage may add any; and the way back."""
    names = [c if c in used else f"_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest doc_id, or without any if none has one.

    Columns of any name come back as they were; no rows give no rows.
    """
    plain, columns = _numbered(docs, "doc_id", "text")
    rows = cut_lineage(plain.withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select(columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere; drop documents of which nothing is left.

    Texts without any stay as they are, empty and null ones too. ``n_chars`` follows the text; other columns of any name
    come back as they were. No rows give no rows.
    """
    plain, columns = _numbered(docs, "doc_id", "text", "n_chars")
    cut = remove_repeats(plain).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights.

    Columns of any name come back as they were; no rows give no rows.
    """
    plain, columns = _numbered(docs, "doc_id", "text", "source")
    # Rows may share a doc_id or have none. The text's hash comes first, so that equal runs take the same ones.
    row = F.struct(F.xxhash64("text").alias("text"), F.monotonically_increasing_id().alias("number"))
    rows = cut_lineage(plain.withColumn("row", row), "numbered")
    copies = mix_sources(rows, row="row").where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(copies, "row").select(columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
