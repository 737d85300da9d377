"""Subword pieces learned by pair merges, so that rare words share hyperedges with common ones.

Words are held as UTF-8 bytes, so every word of any script can be written with the 256 base pieces.
Training works on the table of distinct words, each with its current segmentation (pieces in
hexadecimal, separated by blanks) and its occurrences in the training texts. Every round counts
adjacent pairs with one distributed aggregation and merges those that are the most frequent for
both their pieces; at most one pair for each piece reaches the driver. The word table is stored
after every round, so the plan stays one round deep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyperspread.functions.text import words
from hyperspread.session import cut_lineage

SEP = " "
BYTES = [f"{b:02X}" for b in range(256)]
# A round merges pairs that are at least this share as frequent as the most frequent one; rarer ones wait.
LEAST_SHARE = 0.25


@dataclass(frozen=True)
class PieceVocabulary:
    """Learned pieces ``symbol, piece, pieceId`` (ids below 256 are single bytes) and the word table's segmentations."""

    pieces: DataFrame
    segmented: DataFrame
    merges: list[tuple[str, str]]


def _apply(segmentation: Column, merges: list[tuple[str, str]]) -> Column:
    """Rewrite every occurrence of each pair ``a b`` into ``ab``, left to right."""
    for a, b in merges:
        segmentation = F.regexp_replace(segmentation, rf"\b{a}{SEP}{b}\b", a + b)
    return segmentation


def piece_text(symbol: str) -> str:
    """The piece as text, or each byte as ``<0x..>`` where it holds parts of characters. Words have no ``<``."""
    try:
        return bytes.fromhex(symbol).decode()
    except UnicodeDecodeError:
        return "".join(f"<0x{symbol[i : i + 2]}>" for i in range(0, len(symbol), 2))


def _best_pairs(table: DataFrame) -> list[tuple[str, str]]:
    """Pairs found twice or more that no other pair with the same first or the same second piece beats, best first."""
    symbols = F.split("seg", SEP)
    pairs = (
        table.filter((F.col("weight") > 0) & (F.size(symbols) > 1))
        .select(F.explode(F.arrays_zip(F.slice(symbols, 1, F.size(symbols) - 1).alias("a"), F.slice(symbols, 2, F.size(symbols)).alias("b"))), "weight")
        .groupBy("col.a", "col.b")
        .agg(F.sum("weight").alias("n"))
        .filter("n >= 2")
    )
    first = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "b"))
    second = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("n"), "a"))
    best = pairs.withColumn("_a", first).withColumn("_b", second).filter("_a = 1 AND _b = 1")
    rows = best.orderBy(F.desc("n"), "a", "b").collect()
    return [(r["a"], r["b"]) for r in rows if r["n"] >= LEAST_SHARE * rows[0]["n"]]


def train_pieces(texts: DataFrame, size: int = 1000, text: str = "text", train: str = "train_set") -> PieceVocabulary:
    """Learn at most ``size`` pieces, the 256 single bytes included, from the words of the training texts.

    Merges are added until the vocabulary is full or no pair occurs twice. Ties go to the smaller pieces, so the
    result is the same on every cluster. Every distinct word of ``texts`` is segmented, training or not.
    """
    if size < len(BYTES):
        raise ValueError("size must leave room for the 256 single bytes")
    tokens = texts.select(F.explode(words(text)).alias("word"), F.coalesce(F.col(train).cast("int"), F.lit(0)).alias("_t"))
    table = tokens.groupBy("word").agg(F.sum("_t").alias("weight"))
    digits = F.hex(F.col("word").cast("binary"))
    table = cut_lineage(table.select("word", "weight", F.rtrim(F.regexp_replace(digits, "(..)", f"$1{SEP}")).alias("seg")), "piece-words")
    symbols = dict.fromkeys(BYTES)  # two merge paths can spell the same piece; it keeps its first id
    merges: list[tuple[str, str]] = []
    while len(symbols) < size:
        taken = _best_pairs(table)[: size - len(symbols)]
        if not taken:
            break
        merges.extend(taken)
        symbols.update(dict.fromkeys(a + b for a, b in taken))
        table = cut_lineage(table.select("word", "weight", _apply(F.col("seg"), taken).alias("seg")), "piece-words")
    rows = [(s, piece_text(s), i) for i, s in enumerate(symbols)]
    pieces = texts.sparkSession.createDataFrame(rows, "symbol string, piece string, pieceId int")
    return PieceVocabulary(pieces, table.select("word", "seg"), merges)


def encode_texts(texts: DataFrame, vocabulary: PieceVocabulary, node: str = "textId", text: str = "text") -> DataFrame:
    """``<node>, word_pos, piece_pos, piece, pieceId``: every word of every text as its learned pieces.

    Words are looked up in the segmented word table (a join on the word); the piece dictionary holds at most
    the requested vocabulary size, so it is broadcast.
    """
    occurrences = texts.select(node, F.posexplode(words(text)).alias("word_pos", "word"))
    segmented = occurrences.join(vocabulary.segmented, "word")
    pieces = segmented.select(node, "word_pos", F.posexplode(F.split("seg", SEP)).alias("piece_pos", "symbol"))
    return pieces.join(F.broadcast(vocabulary.pieces), "symbol").select(node, "word_pos", "piece_pos", "piece", "pieceId")
