"""Formatting conversations as training texts: windows of whole turns within a token budget.

Running token totals place every turn in its conversation, however long that is. A stretch of a
conversation is then cut into windows. Each begins with the system turn and some of the turns before
it, repeated for context; only assistant texts that are new in a window are under its loss mask.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperspread.llm.tokens import word_encoder
from hyperspread.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Budget:
    """Tokens of a window, of the history it may repeat, and of the stretches that tasks cut into windows."""

    window: int = 2_048
    history: int = 256
    stretch: int = 65_536


def escape(text: str) -> str:
    """``text`` without "<|", which marks the template's control strings: one backslash more after each such "<"."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turn_text(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins. A role stays on one line."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END, len(head)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted window was made of."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def window_spans(tokens: list[int], fixed: int, past: int, budget: Budget) -> list[tuple[int, int, int]]:
    """Windows over turns with these token counts, as (first repeated turn, first new turn, end).

    The first ``past`` turns were new in an earlier stretch and serve only as history. ``fixed`` tokens of each
    window that doesn't start the conversation go to the system turn. A turn over the budget gets a window alone.
    """
    total = [0, *accumulate(tokens)]
    spans = []
    at = past
    while at < len(tokens):
        back = at
        while back and total[at] - total[back - 1] <= budget.history:
            back -= 1
        room = budget.window - (fixed if at or past else 0)
        if total[at + 1] - total[back] > room:
            back = at
        end = max(at + 1, bisect_right(total, total[back] + room) - 1)
        spans.append((back, at, end))
        at = end
    return spans


def _measurer(tokenizer: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            roles, texts = ([x or "" for x in batch.column(c).to_pylist()] for c in ("role", "text"))
            found = encoder.encode([turn_text(r, t)[0] for r, t in zip(roles, texts, strict=True)])
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array(roles), pa.array(texts), pa.array([len(f) // 4 for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "role", "text", "tokens"])

    return run


def _writer(budget: Budget) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for stretch in batch.to_pylist():
                turns = stretch["turns"]
                system = turns.pop(0) if turns[0]["kind"] == 0 else None  # repeated from the conversation's start
                past = sum(t["kind"] == 1 for t in turns)
                if system is None and turns[0]["begin"] == 0 and turns[0]["role"] == "system":
                    system = turns[0]
                fixed = system["tokens"] if system else 0
                for back, at, end in window_spans([t["tokens"] for t in turns], fixed, past, budget):
                    chosen = turns[back:end]
                    repeated = at - back
                    if system and at and chosen[0] is not system:
                        chosen, repeated = [system, *chosen], repeated + 1
                    parts, masks, length = [], [], 0
                    for k, turn in enumerate(chosen):
                        part, text_at = turn_text(turn["role"], turn["text"])
                        if k >= repeated and turn["role"] == "assistant":
                            masks.append({"start": length + text_at, "length": len(part) - text_at - len(END)})
                        parts.append(part)
                        length += len(part)
                    row = {"conv_id": stretch["conv_id"], "begin": turns[at]["begin"], "n_repeated": repeated, "formatted": "".join(parts)}
                    rows.append(row | {"loss": masks, "tokens": sum(t["tokens"] for t in chosen)})
            yield pa.RecordBatch.from_pylist(rows, WINDOWS)

    return run


WINDOWS = pa.schema(
    {
        "conv_id": pa.int64(),
        "begin": pa.int64(),
        "n_repeated": pa.int32(),
        "formatted": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
        "tokens": pa.int64(),
    }
)


def format_conversations(conversations: DataFrame, tokenizer: str, budget: Budget = Budget()) -> DataFrame:
    """Training windows for the rows of ``conversations(conv_id, turn, role, text)``.

    ``formatted`` holds whole turns, the first ``n_repeated`` of them for context only; ``loss`` has the places,
    in characters, of the texts to learn; ``begin`` orders a conversation's windows. Turns are ordered by
    ``turn``, then role and text, with nulls first. A null text or role is empty. Repeated rows are turns of
    their own, and rows without a conv_id form one conversation. Other columns are ignored.
    """
    spark = conversations.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["turn", "role", "text"]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    rows = rows.mapInArrow(_measurer(tokenizer), "conv_id long, turn long, role string, text string, tokens long")
    # Turns before one's own: totals of earlier partitions of the sorted rows, then those of its own partition.
    dealt = rows.repartitionByRange(parts, "conv_id", *order).withColumn("part", F.spark_partition_id())
    dealt = cut_lineage(dealt, "turns")
    sums = dealt.groupBy("conv_id", "part").agg(F.sum("tokens").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("conv_id").alias("c"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("ahead", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    placed = placed.join(sums, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
    begin = F.col("before") + F.col("ahead")
    placed = placed.select("conv_id", begin.alias("begin"), "role", "text", "tokens", F.floor(begin / budget.stretch).alias("stretch"))

    # Kinds: 0 the system turn in later stretches, 1 history from the stretch before, 2 new turns.
    history = placed.where((F.col("stretch") + 1) * budget.stretch - F.col("begin") <= budget.history)
    history = history.withColumn("stretch", F.col("stretch") + 1).withColumn("kind", F.lit(1))
    later = placed.where("stretch > 0").select(F.col("conv_id").alias("c"), F.col("stretch").alias("s")).distinct()
    system = placed.where("begin = 0 and role = 'system'").join(later, F.col("conv_id").eqNullSafe(F.col("c")))
    system = system.select("conv_id", "begin", "role", "text", "tokens", F.col("s").alias("stretch"), F.lit(0).alias("kind"))
    turns = placed.withColumn("kind", F.lit(2)).unionByName(history).unionByName(system)
    stretches = turns.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("kind", "begin", "tokens", "role", "text"))).alias("turns"), F.max("kind").alias("newest")
    )
    stretches = stretches.where("newest = 2").select("conv_id", "turns")
    schema = "conv_id long, begin long, n_repeated int, formatted string, loss array<struct<start: long, length: long>>, tokens long"
    return stretches.mapInArrow(_writer(budget), schema)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for w in batch.to_pylist():
            new = read_turns(w["formatted"])[w["n_repeated"] :]
            loss = "".join(unescape(w["formatted"][m["start"] : m["start"] + m["length"]]) for m in w["loss"])
            turns = "".join(f"{role}\n{text}\n" for role, text in new)
            rows.append((w["conv_id"], w["begin"], len(new), turns, loss, len(w["formatted"])))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "begin", "n_turns", "turns", "loss", "chars"])


def _digester(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest rows that come sorted by conversation, one at a time, so that a long one needs no more memory."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    now: list | None = None

    def table(done: list[list]) -> pa.RecordBatch:
        rows = [(c, n, t.hexdigest(), m, x.hexdigest(), f) for c, n, t, m, x, f in done]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=names)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now[0] != row["conv_id"]:
                done += [now] if now else []
                now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            now[1] += row["n_turns"]
            now[2].update(row["turns"].encode())
            now[3] += len(row["loss"])
            now[4].update(row["loss"].encode())
            now[5] += row["chars"]
        if done:
            yield table(done)
    if now:
        yield table([now])


def digest_windows(windows: DataFrame) -> DataFrame:
    """What can be read back from formatted windows, per conversation: turn count and digests of turns and learned text."""
    pieces = windows.mapInArrow(_reader, "conv_id long, begin long, n_turns long, turns string, loss string, chars long")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "begin").mapInArrow(_digester, schema)
