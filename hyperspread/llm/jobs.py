"""Whole jobs of the corpus operators: each reads its table from a folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.llm.language_model import score_documents
from hyperspread.llm.mixing import mix_sources
from hyperspread.llm.near_duplicates import Likeness, near_duplicate_groups
from hyperspread.llm.near_vectors import near_duplicate_vectors
from hyperspread.llm.packing import pack_documents
from hyperspread.llm.quality import judge_documents, train_judge
from hyperspread.llm.repeats import remove_repeats
from hyperspread.llm.resampling import Target, resample
from hyperspread.llm.sharding import even_tree, place_documents
from hyperspread.llm.token_counts import count_tokens
from hyperspread.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a three-word model of all the others."""
    return score_documents(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards, and its shard once a ninth is added."""
    return place_documents(read_table(spark, folder, "documents"), even_tree(8))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), Likeness(percent=85, words=3))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes of each document."""
    return mix_sources(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere, as a digest."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of each document, by trees trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return judge_documents(documents, train_judge(documents, read_table(spark, folder, "labels")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and how much of it fits in 1,024 of them."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), limit=1_024)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), Target())
