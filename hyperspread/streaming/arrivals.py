"""Keep scoring a stream of new nodes against a saved hyperedge model.

Each arrival names a node and hyperedges that it joins; a node may arrive again with more of them. The stream
remembers the model's hyperedges of every node in checkpointed state, so that a later arrival brings the node's
score up to date, and a redelivered one changes nothing. State has no watermark: late rows count like any others.

The output folder holds one row per node. Most micro-batches only write the rows that they changed; every
so often one writes the whole table, so that neither a batch nor a reader handles more than a few of them. A batch
that Spark replays after a failure writes the same rows to the same place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from hyperspread.model import HypergraphAveragerModel
from hyperspread.operators.skew import join_splitting_hot
from hyperspread.schema import EDGE, EDGE_PROP, NODE, TABLE_SCHEMAS
from hyperspread.session import complete_tables

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Every so many micro-batches the output is written as a whole.
WHOLE_EVERY = 20
_CHANGED = f"{NODE} long, prediction double, batch_id long"


class _JoinedEdges(StatefulProcessor):
    """Remembers the scores of the hyperedges that a node has joined; puts out their mean when one is new."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.joined = handle.getValueState("joined", "edges array<long>, scores array<double>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.joined.get()
        scores = dict(zip(before[0], before[1])) if before else {}
        known = len(scores)
        for row in rows:
            scores.setdefault(row[EDGE], row[EDGE_PROP])
        if len(scores) > known:
            self.joined.update((list(scores), list(scores.values())))
            # An exact sum, so that the order of arrivals doesn't show.
            found = [s for s in scores.values() if s is not None]
            yield Row(nodeId=key[0], prediction=math.fsum(found) / len(found) if found else None)

    def close(self) -> None:
        pass


def _written(spark: SparkSession, folder: str) -> list[int]:
    """The batches that have a complete table in ``folder``."""
    return sorted(int(path.split("/")[-1]) for path in complete_tables(spark, f"{folder}/*"))


def _newest(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The newest row of each node: the last whole table and the changes since, of batches earlier than ``before``."""
    earlier = lambda kind: [b for b in _written(spark, f"{output}/{kind}") if before is None or b < before]
    whole = earlier("whole")[-1:]
    paths = [f"{output}/whole/{b}" for b in whole]
    paths += [f"{output}/changes/{b}" for b in earlier("changes") if not whole or b > whole[0]]
    rows = spark.read.schema(_CHANGED).parquet(*paths) if paths else spark.createDataFrame([], _CHANGED)
    if len(paths) == len(whole):
        return rows  # each node once
    return _last_of_each(rows)


def _last_of_each(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("prediction", "batch_id"), "batch_id").alias("_last")
    return rows.groupBy(NODE).agg(last).select(NODE, "_last.prediction", "_last.batch_id")


def start_arrival_scoring(
    spark: SparkSession,
    source: str,
    model_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source`` (a folder or glob of Parquet files) into ``output``.

    A node's score is the mean of the model's non-null scores over the distinct hyperedges of all its arrivals; nodes
    that join none of the model's hyperedges have no row. The state lives in RocksDB inside ``checkpoint``, so it may
    outgrow memory; the provider is only set when the session has none configured.
    """
    if spark.conf.get(STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)
    model = HypergraphAveragerModel.load(model_path)
    reader = spark.readStream.schema(TABLE_SCHEMAS["arrivals"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrivals = reader.parquet(source).dropDuplicates(["arrival_id", NODE, "members"])
    joined = join_splitting_hot(arrivals.select(NODE, F.explode("members").alias(EDGE)), model.edge_scores, EDGE, model.hot, spread_by=NODE)
    scores = joined.select(NODE, EDGE, EDGE_PROP).groupBy(NODE)
    changed = scores.transformWithState(_JoinedEdges(), f"{NODE} long, prediction double", "Append", "None")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        kind = "changes"
        if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            kind, rows = "whole", _last_of_each(_newest(spark, output, before=batch_id).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{output}/{kind}/{batch_id}")

    writer = changed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def scored_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """``nodeId, prediction``: the stream's output so far, one row per node; none if no arrival has joined a known hyperedge."""
    return _newest(spark, output).select(NODE, "prediction")
