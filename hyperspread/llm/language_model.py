"""Scoring documents with a three-word language model of all other documents, backing off to shorter sequences.

A word scores its count after the two words before it, over the count of those two. If no other text has the
three words, it scores 0.4 times the same for one word before it, and if none has the two, 0.16 times its share
of all words. Every count leaves out what the scored document itself has.

Each word of a text is sent once, with its two neighbours, to the partition of its hash. There the rows of a
word give its count, those of all its pairs and those of all three-word sequences around it: a count table for
each length, which the documents' sequences meet where they are counted. The scores go back to the block of
texts they came from and are added up.

Frequent sequences would fill single partitions. The counts of all that hold more than a set share of the corpus
are known to every task (their number is bounded by that share), and their rows are spread by longer sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.llm.words import Block, blocks, mixed
from hyperspread.session import cut_lineage

BACKOFF = 0.4
# A word that makes up at least one in RANKED of the corpus is sent as a short rank; others are sent as hashes. Scores don't
# depend on it.
RANKED = 1 << 21
# Rows are dealt out so that a partition gets about this many. A sequence that fills a partition alone counts as frequent; the
# fewer do, the less is sent, since the rows of frequent words go out twice.
PARTITION_WORDS = 1_000_000
BLOCK_BYTES = 4 << 20
# Stands for the missing neighbour of a text's first or last word.
NONE = np.uint64(0)
UNRANKED = np.uint64(1 << 63)
# Which scores a row is for: those that need all rows of a word and its left neighbour, or of a word and its right one.
LEFT, RIGHT = 1, 2


def _sequence(*words: np.ndarray) -> np.ndarray:
    """A 64-bit code for each sequence of words (or of a text's number and words)."""
    code = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        code = mixed(code * np.uint64(0x9E3779B97F4A7C15) + word)
    return code


def _sums(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each key, the sum of ``n`` over all equal keys."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    del keys
    sums = np.empty(len(order), np.int64)
    if len(order):
        sums[order] = np.repeat(np.add.reduceat(n[order], starts, dtype=np.int64), np.diff(starts, append=len(order)))
    return sums


@dataclass(frozen=True)
class Counts:
    """Some codes in ascending order, each with a number above 0."""

    codes: np.ndarray
    numbers: np.ndarray

    @staticmethod
    def of_rows(codes: np.ndarray, numbers: np.ndarray) -> Counts:
        order = np.argsort(codes)
        return Counts(codes[order], numbers[order])

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The number of each code, 0 for those that are not listed."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.numbers[at], 0)


def _names(block: Block, ranks: Counts) -> np.ndarray:
    codes = block.word_codes()
    rank = ranks.of(codes).astype(np.uint64)
    return np.where(rank > 0, rank, codes | UNRANKED)


def _counted(codes: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(codes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["code", "n"])


def _word_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, block_bytes=BLOCK_BYTES):
        yield _counted(block.word_codes())


def _sequence_counter(ranks: Counts, frequent: Counts) -> Callable:
    """Counts the sequences of two and three words that are all frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=BLOCK_BYTES):
            names = _names(block, ranks)
            often = frequent.of(_sequence(names)) > 0
            for size in (2, 3):
                start = block.window_starts(size)
                for i in range(size):
                    start = start[often[start + i]]
                yield _counted(_sequence(*(names[start + i] for i in range(size))))

    return run


def _fetched(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("code", "n").toArrow()
    return table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("code").agg(F.sum("n").alias("n"))


def frequent_sequences(texts: DataFrame, words: DataFrame, total: int, least: int, ranked: int) -> tuple[Counts, Counts]:
    """Ranks of the words that have them, and the counts of all sequences of up to three words that occur ``least`` times.

    At most ``total / least`` sequences of each length can do so, and at most ``ranked`` words have ranks, unless more are frequent.
    """
    codes, n = _fetched(words.where(F.col("n") >= min(least, max(total // ranked, 1))))
    order = np.lexsort((codes, -n))
    ranks = Counts.of_rows(codes[order], np.arange(1, len(codes) + 1))
    often = np.flatnonzero(n[order] >= least)
    single = Counts.of_rows(_sequence(often.astype(np.uint64) + np.uint64(1)), n[order][often])
    longer = _added(texts.mapInArrow(_sequence_counter(ranks, single), "code long, n long"))
    codes, n = _fetched(longer.where(F.col("n") >= least))
    return ranks, Counts.of_rows(np.append(single.codes, codes), np.append(single.numbers, n))


@dataclass
class Rows:
    """Words of texts with their neighbours, distinct in each text, and how often the text has each of their sequences."""

    text: np.ndarray
    left: np.ndarray
    word: np.ndarray
    right: np.ndarray
    n: np.ndarray
    own_word: np.ndarray
    own_left: np.ndarray  # the pair with the left neighbour
    own_right: np.ndarray

    def at(self, chosen: np.ndarray | slice) -> Rows:
        return Rows(*(column[chosen] for column in vars(self).values()))

    def sequences(self) -> tuple[np.ndarray, ...]:
        """Codes of the word, its pairs to the left and right, and all three."""
        return tuple(self.each_sequence())

    def each_sequence(self) -> Iterator[np.ndarray]:
        """As ``sequences()``, one at a time."""
        a, b, c = self.left, self.word, self.right
        for words in ((b,), (a, b), (b, c), (a, b, c)):
            yield _sequence(*words)

    def scores(self, role: np.ndarray, counts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """The part of the log score that each row adds, and how many words score by their share of all words.

        ``counts`` are those of ``sequences()`` in all texts. The number of all words is left out; see ``_summed``.
        """
        word, left, right, three = (c - own for c, own in zip(counts, (self.own_word, self.own_left, self.own_right, self.n)))
        log = lambda count: np.log(np.maximum(count, 1))
        has_left, has_right = self.left != NONE, self.right != NONE
        by_three = has_left & has_right & (three > 0)
        alone = (role & LEFT > 0) & ~(has_left & (left > 0))
        score = np.where((role & LEFT > 0) & by_three, log(three) - log(left), 0)
        score += np.where((role & RIGHT > 0) & has_right & ~by_three & (right > 0), np.log(BACKOFF) + log(right) - log(word), 0)
        score += np.where(alone, 2 * np.log(BACKOFF) + log(word), 0)
        return self.n * score, self.n * alone


def _rows(block: Block, ranks: Counts) -> Rows:
    names, text = _names(block, ranks), block.row.astype(np.uint64)
    left, right = np.append(NONE, names[:-1])[: len(names)], np.append(names[1:], NONE)[: len(names)]
    full = np.flatnonzero(block.counts)
    left[block.first[full]] = right[block.first[full + 1] - 1] = NONE
    _, at, n = np.unique(_sequence(text, left, names, right), return_index=True, return_counts=True)
    order = np.argsort(at)
    at, n = at[order], n[order]
    text, left, word, right = text[at], left[at], names[at], right[at]
    own = (_sums(_sequence(text, *words), n) for words in ((word,), (left, word), (word, right)))
    return Rows(text.astype(np.int64), left, word, right, n, *own)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers, compressed byte position by byte position, since most numbers are small."""
    raw = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    sizes = np.array([len(raw), *(len(c) for c in columns)], np.uint32)
    return sizes.tobytes() + pa.Codec("zstd").compress(raw, asbytes=True)


def _unpacked(data: bytes, kinds: list[str]) -> list[np.ndarray]:
    sizes = np.frombuffer(data, np.uint32, len(kinds) + 1)
    raw = np.frombuffer(pa.Codec("zstd").decompress(data[sizes.nbytes :], int(sizes[0])), np.uint8)
    columns, at = [], 0
    for size, kind in zip(sizes[1:].tolist(), map(np.dtype, kinds)):
        end = at + size * kind.itemsize
        columns.append(np.ascontiguousarray(raw[at:end].reshape(kind.itemsize, size).T).view(kind).reshape(size))
        at = end
    return columns


ROW_KINDS = ["u1", *["<u4"] * 8, "<u8"]
SUM_KINDS = ["<u4", "<f8", "<u4"]
# Sums of some texts of a block; one row of each block also has the sizes and ids of all its texts.
SUMS = "block long, sums binary, sizes array<long>, ids array<long>"
SUM_TYPES = {"block": pa.int64(), "sums": pa.binary(), "sizes": pa.list_(pa.int64()), "ids": pa.list_(pa.int64())}


def _pack_rows(rows: Rows, role: np.ndarray) -> bytes:
    words = np.stack([rows.left, rows.word, rows.right])
    rare = words >= UNRANKED
    short = np.where(rare, np.uint64(0xFFFFFFFF), words)
    own = (rows.text, *short, rows.n, rows.own_word, rows.own_left, rows.own_right)
    return _packed([role.astype(np.uint8), *(c.astype(np.uint32) for c in own), words[rare]])


def _unpack_rows(data: bytes) -> tuple[np.ndarray, Rows]:
    role, text, left, word, right, *own, hashes = _unpacked(data, ROW_KINDS)
    words = np.stack([left, word, right]).astype(np.uint64)
    words[words == 0xFFFFFFFF] = hashes
    return role, Rows(text, *words, *own)


def _pack_sums(text: np.ndarray, score: np.ndarray, alone: np.ndarray) -> bytes:
    """Sums for each text that has any."""
    present, at = np.unique(text, return_inverse=True)
    return _packed([present.astype(np.uint32), np.bincount(at, score).astype(float), np.bincount(at, alone).astype(np.uint32)])


def _dealer(ranks: Counts, frequent: Counts, parts: int) -> Callable:
    """Deals a block's rows out by hash, and scores those at once whose counts are all known."""

    def sent(rows: Rows) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Which rows go out, in which role, and the sequence that all rows in their partition must share."""
        word, left, right, three = rows.sequences()
        often, often_left, often_right, often_three = (frequent.of(c) > 0 for c in (word, left, right, three))
        has_left, has_right = rows.left != NONE, rows.right != NONE
        yield ~often, LEFT | RIGHT, word
        yield often & has_left & ~(often_left & (~has_right | often_three)), LEFT, np.where(often_left, three, left)
        yield often & has_right & ~(often_right & (~has_left | often_three)), RIGHT, np.where(often_right, three, right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(blocks(batches, block_bytes=BLOCK_BYTES)):
            name = (TaskContext.get().partitionId() << 32) + number
            rows = _rows(block, ranks)
            here = np.full(len(rows.n), LEFT | RIGHT)
            chosen, roles, keys = [], [], []
            for out, role, key in sent(rows):
                here[out] &= ~role
                chosen.append(np.flatnonzero(out))
                roles.append(np.full(len(chosen[-1]), role))
                keys.append(key[out])
            known = np.flatnonzero(here)
            done = rows.at(known)
            score, alone = done.scores(here[known], tuple(frequent.of(c) for c in done.sequences()))
            ids = block.batch.column("doc_id").to_pylist()
            found = [(name % parts, None, name, _pack_sums(done.text, score, alone), block.counts.tolist(), ids)]

            chosen, roles = np.concatenate(chosen), np.concatenate(roles)
            part = (np.concatenate(keys) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((chosen, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[p] : cuts[p + 1]]
                found.append((p, _pack_rows(rows.at(chosen[own]), roles[own]), name, None, None, None))
            types = {"part": pa.int64(), "rows": pa.binary(), **SUM_TYPES}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types.values())], names=list(types))

    return run


def _counter(frequent: Counts) -> Callable:
    def run(part: pa.Table) -> pa.Table:
        """Count the sequences of a partition over all texts, and score each text's share of them."""
        dealt = part.filter(part["rows"].is_valid())
        summed = part.filter(part["sums"].is_valid()).select(list(SUM_TYPES)).cast(pa.schema(SUM_TYPES))
        if not len(dealt):
            return summed
        found = [_unpack_rows(data.as_py()) for data in dealt["rows"]]
        cuts = np.cumsum([0, *(len(role) for role, _ in found)])
        role = np.concatenate([role for role, _ in found])
        rows = Rows(*(np.concatenate(columns) for columns in zip(*(vars(rows).values() for _, rows in found))))
        del found
        # Roles are counted apart, since a frequent word's rows can come to the same partition in both.
        counts = []
        for code in rows.each_sequence():
            known = frequent.of(code)
            counts.append(np.where(known > 0, known, _sums(code + role, rows.n)))
            del code, known
        # Only the counts need all rows at once. Each block's share is scored alone, which takes far less memory.
        sums = []
        for own in map(slice, cuts[:-1], cuts[1:]):
            score, alone = rows.at(own).scores(role[own], tuple(c[own] for c in counts))
            sums.append(_pack_sums(rows.text[own], score, alone))
        nothing = [None] * len(sums)
        back = pa.table({"block": dealt["block"], "sums": sums, "sizes": nothing, "ids": nothing}, pa.schema(SUM_TYPES))
        return pa.concat_tables([summed, back])

    return run


def _summed(total: int) -> Callable:
    def run(block: pa.Table) -> pa.Table:
        """Add up the scores of a block's texts."""
        head = block.filter(block["ids"].is_valid())
        n_words = np.array(head["sizes"][0].as_py(), np.int64)
        # Backing off costs nothing where a text has no earlier words: twice for its first word, once for its second.
        score = -np.log(BACKOFF) * (2.0 * (n_words > 0) + (n_words > 1))
        others = np.log(np.maximum(total - n_words, 1))
        for data in block["sums"].to_pylist():
            text, part, alone = _unpacked(data, SUM_KINDS)
            score[text] += part - alone * others[text]
        mean = pa.array(score / np.maximum(n_words, 1), mask=n_words == 0)
        ids = pa.array(head["ids"][0].as_py(), pa.int64())
        return pa.table({"doc_id": ids, "n_words": n_words, "log_score": score, "mean_log_score": mean})

    return run


def score_documents(documents: DataFrame, ranked: int = RANKED, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for each row of ``documents(doc_id long, text)``.

    ``log_score`` sums natural logarithms over all words. A word that no other text has counts as one. Texts
    without words score 0 and have no mean. A repeated row counts as another text, and doc_id may be null or
    repeated. Other columns are ignored. ``ranked`` and ``partition_words`` don't change the scores.

    A task that is repeated must get its rows in the same order, as it does from stored files.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    words = cut_lineage(_added(texts.mapInArrow(_word_counter, "code long, n long")), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // partition_words)
    ranks, frequent = frequent_sequences(texts, words, total, max(total // parts, 2), ranked)

    rows = documents.select("doc_id", "text").mapInArrow(_dealer(ranks, frequent, parts), "part long, rows binary, " + SUMS)
    scored = rows.groupBy("part").applyInArrow(_counter(frequent), SUMS)
    return scored.groupBy("block").applyInArrow(_summed(total), "doc_id long, n_words long, log_score double, mean_log_score double")
