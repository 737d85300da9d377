"""Text jobs: short texts as a hypergraph of frequent words, class dictionaries, sentiment spreading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.functions.text import clean_name
from hyperspread.operators import builders as bd
from hyperspread.operators import multiclass as mc
from hyperspread.operators import subwords as sw
from hyperspread.schema import EDGE, NODE, TARGET
from hyperspread.sources import read_table

# Words of every text, class names and the training vocabulary, in DuckDB SQL.
TEXT_CTES = r"""
names AS (
    SELECT textId, train_set, nullif(lower(regexp_replace(sentiment, '^\s+|\s+$', '', 'g')), '') AS label FROM short_texts
),
idx AS (
    SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index, count(*) AS n
    FROM names WHERE label IS NOT NULL GROUP BY label
),
all_tokens AS (SELECT textId, unnest(regexp_split_to_array(lower(text), '[^\p{L}]+')) AS token FROM short_texts),
toks AS (SELECT textId, token FROM all_tokens WHERE token <> ''),
counts AS (
    SELECT t.token, count(*) AS n FROM toks t JOIN short_texts s ON t.textId = s.textId WHERE s.train_set GROUP BY t.token
),
vocab AS (
    SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token ASC) AS INTEGER) AS rank FROM counts
    QUALIFY rank <= 1000
)"""

LABEL_INDEX_SQL = "WITH" + TEXT_CTES + "\nSELECT label, label_index, n FROM idx"


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "short_texts")


def label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Dictionary from sentiment names (trimmed, lower-cased) to class ids 0.. in name order."""
    return bd.label_index(_texts(spark, tables), "sentiment")


ONE_HOT_LABELS_SQL = (
    "WITH"
    + TEXT_CTES
    + """
SELECT n.textId, i.label_index,
       """
    + ",\n       ".join(f"CAST(coalesce(i.label_index = {k}, false) AS BIGINT) AS y_{k}" for k in range(5))
    + """
FROM names n LEFT JOIN idx i ON n.label = i.label"""
)


def one_hot_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Wide one-hot class table of the short texts, one indicator column per class."""
    texts = _texts(spark, tables)
    return bd.one_hot(texts, "textId", "sentiment", bd.label_index(texts, "sentiment"))


EDGES_FROM_TEXT_SQL = "WITH" + TEXT_CTES + "\nSELECT textId, token FROM toks"


def edges_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Texts as incidence rows: each text a node, each word occurrence a membership of that word."""
    return bd.edges_from_text(_texts(spark, tables))


VOCABULARY_TOPK_SQL = "WITH" + TEXT_CTES + "\nSELECT token, n, rank FROM vocab"


def training_vocabulary(texts: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent words of the training texts."""
    return bd.vocabulary_topk(bd.edges_from_text(texts.filter(F.col("train_set"))), k)


def vocabulary_topk(spark: SparkSession, tables: str) -> DataFrame:
    """The thousand most frequent words of the training texts, with counts and ranks."""
    return training_vocabulary(_texts(spark, tables), 1000)


def text_hypergraph(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``nodeId, edgeId``: word occurrences of every text restricted to the vocabulary (repeats kept).

    The vocabulary holds at most k words, so it is broadcast.
    """
    tokens = bd.edges_from_text(texts)
    kept = tokens.join(F.broadcast(vocabulary.select("token")), "token")
    return kept.select(F.col("textId").alias(NODE), F.col("token").alias(EDGE))


def _sentiment_accuracy(texts: DataFrame, incidence: DataFrame) -> DataFrame:
    """``train_set, accuracy, n`` of one-layer class spreading from training texts over ``incidence``."""
    index = bd.label_index(texts, "sentiment")
    classes = texts.select(F.col("textId").alias(NODE), "train_set", clean_name("sentiment").alias("label")).join(
        index.select("label", "label_index"), "label"
    )
    seeds = classes.filter(F.col("train_set")).select(NODE, F.col("label_index").alias(TARGET))
    winners = mc.predicted_class(mc.class_node_scores(incidence, mc.class_edge_scores(incidence, seeds)))
    joined = classes.join(winners.select(NODE, TARGET), NODE, "left")
    hit = F.coalesce((F.col(TARGET) == F.col("label_index")).cast("double"), F.lit(0.0))
    return joined.groupBy("train_set").agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def sentiment_spread_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Spread training sentiments over shared frequent words; accuracy on train and test texts."""
    texts = _texts(spark, tables)
    return _sentiment_accuracy(texts, text_hypergraph(texts, training_vocabulary(texts, 1000)))


def subword_vocabulary(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """Learn ``size`` subword pieces from the training texts and encode every text into piece ids.

    Returns ``textId, word_pos, piece_pos, piece, pieceId``: one row per piece of
    every word occurrence; ``(textId, pieceId)`` are incidence rows of a text
    hypergraph whose hyperedges are pieces rather than whole words.
    """
    texts = _texts(spark, tables)
    return sw.encode_texts(texts, sw.train_pieces(texts, size))


def sentiment_subword_accuracy(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """Spread training sentiments over learned subword pieces (not whole words); accuracy on train and test texts.

    Each text is a node, each of its pieces one membership (repeats count).
    """
    texts = _texts(spark, tables)
    pieces = sw.encode_texts(texts, sw.train_pieces(texts, size))
    incidence = pieces.select(F.col("textId").alias(NODE), F.col("pieceId").cast("long").alias(EDGE))
    return _sentiment_accuracy(texts, incidence)
