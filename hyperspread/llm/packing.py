"""Packing tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.llm.tokens import word_encoder
from hyperspread.llm.words import blocks

# Documents are packed in groups of about this many, each within one task.
GROUP_DOCUMENTS = 8_192
END_OF_TEXT = b"\0\0\0\0"


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most. The cost of attention is the sum of squared piece lengths.

    The defaults leave only the tokens as a real limit. A piece that breaks a limit even alone gets a
    sequence of its own. ``weights`` say how much room left in each of the three counts in the choice.
    """

    tokens: int = 2_048
    documents: int = 2_048
    cost: int = 2_048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def _cutter(tokenizer: str, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for block in blocks(batches):
            rows: list[tuple] = []
            batch = block.batch
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += END_OF_TEXT
                for piece, start in enumerate(range(0, len(ids) // 4, longest)):
                    part = ids[4 * start : 4 * (start + longest)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(documents: DataFrame, tokenizer: str, longest: int = 2_048) -> DataFrame:
    """Pieces of at most ``longest`` ids of each row of ``documents(doc_id, text)``, the end mark 0 included.

    Null and empty texts have the end mark alone. ``ids_crc32`` is over the piece's ids as little-endian 32-bit numbers.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(_cutter(tokenizer, longest), schema)


def best_fit(length: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, into the sequence that it leaves with the least room.

    Room left is measured as the weighted norm of the tokens, documents and attention cost still free, as
    shares of the capacity. Only sequences with room in all three are considered.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.cost], float)
    weights = np.array(capacity.weights)[:, None]
    free = np.zeros((3, len(length)))
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    used = first = 0
    for i in np.argsort(-length, kind="stable"):
        need = np.array([length[i], 1.0, float(length[i]) ** 2]) / limits
        rest = free[:, first:used] - need[:, None]
        fits = np.flatnonzero((rest >= -1e-12).all(axis=0))
        if len(fits):
            at = first + fits[(weights * rest[:, fits] ** 2).sum(axis=0).argmin()]
        else:
            at, used = used, used + 1
            free[:, at] = 1.0
        sequence[i], offset[i] = at, round((1 - free[0, at]) * capacity.tokens)
        free[:, at] -= need
        while first < used and (free[:, first] <= 1e-12).any():
            first += 1  # full ones at the front are never looked at again
    return sequence, offset


def _packer(capacity: Capacity) -> Callable:
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_fit(pieces["length"].to_numpy(), capacity)
        ids = (pieces["grp"].to_numpy() << 32) + sequence
        return pieces.drop_columns(["grp"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """A place in a sequence for every piece of every row of ``documents(doc_id, text)``.

    Only documents longer than a sequence are cut. Groups of documents are packed side by side; each
    leaves at most a few sequences unfilled, among thousands. Repeated and null doc_ids are packed like
    any others; other columns are ignored.
    """
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    pieces = token_pieces(documents, tokenizer, capacity.tokens)
    group = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("ids_crc32"))), F.lit(groups))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.withColumn("grp", group).groupBy("grp").applyInArrow(_packer(capacity), schema)
