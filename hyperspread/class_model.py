"""A stored class model: how many rows of each hyperedge belong to each class, kept under a name and updated in place.

The first version holds the counts of an incidence table, each later one only what some arrivals added, with a
record of what was learned: the arrivals' memberships and labels. So learning costs work in proportion to the
arrivals, learning the same ones again changes nothing, and the scores always equal those of a model fitted
afresh on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperspread.operators.multiclass import EDGE_SCORE, arrival_memberships, classify_new_nodes
from hyperspread.schema import EDGE, NODE, TARGET
from hyperspread.session import cut_lineage
from hyperspread.sources.versions import Versions

_SCHEMAS = {
    "counts": f"{EDGE} long, {TARGET} int, n long",
    "memberships": f"{NODE} long, {EDGE} long",
    "labels": f"{NODE} long, {TARGET} int, age long",
}
# Training nodes keep their class, whatever an arrival says.
_FIXED = -(1 << 62)


def settled_labels(arrivals: DataFrame) -> DataFrame:
    """``nodeId, target, age``: each node's known label that arrived last, ties to the smaller; ``age`` orders them."""
    known = arrivals.where(F.col("label").isNotNull() & ~F.isnan(F.col("label").cast("double")))
    known = known.select(NODE, F.col("label").cast("int").alias(TARGET), F.coalesce(-F.unix_micros("arrived_at"), F.lit(1 << 62)).alias("age"))
    return _settled(known)


def _settled(labels: DataFrame) -> DataFrame:
    first = F.min(F.struct("age", TARGET)).alias("_first")
    return labels.groupBy(NODE).agg(first).select(NODE, f"_first.{TARGET}", "_first.age")


@dataclass(frozen=True)
class ClassModel:
    """The model stored under a name, as it was at ``version``; see :meth:`create` and :meth:`load`."""

    stored: Versions
    version: int

    def _read(self, table: str) -> DataFrame:
        return self.stored.read(table, 0, self.version)

    @classmethod
    def create(cls, spark: SparkSession, name: str, incidence: DataFrame, seeds: DataFrame) -> ClassModel:
        """Store the first version under a new name, from ``incidence(nodeId, edgeId)`` and ``seeds(nodeId, target)``."""
        if cls.exists(spark, name):
            raise ValueError(f"there is a class model named {name} already")
        rows = incidence.select(NODE, EDGE).join(seeds.select(NODE, TARGET), NODE, "left")
        tables = {
            "counts": rows.groupBy(EDGE, TARGET).agg(F.count("*").alias("n")),
            "memberships": spark.createDataFrame([], _SCHEMAS["memberships"]),
            "labels": seeds.select(NODE, TARGET, F.lit(_FIXED).alias("age")),
        }
        stored = Versions(spark, name, _SCHEMAS)
        stored.write(0, tables)
        return cls(stored, 0)

    @classmethod
    def exists(cls, spark: SparkSession, name: str) -> bool:
        """Whether there is a model of that name."""
        return Versions(spark, name, _SCHEMAS).current() is not None

    @classmethod
    def load(cls, spark: SparkSession, name: str) -> ClassModel:
        """The current version of the model stored under ``name``."""
        stored = Versions(spark, name, _SCHEMAS)
        version = stored.current()
        if version is None:
            raise ValueError(f"there is no class model named {name}")
        return cls(stored, version)

    def at(self, version: int) -> ClassModel:
        """The model as it was at an earlier version."""
        return ClassModel(self.stored, version)

    def counts(self) -> DataFrame:
        """``edgeId, target, n``: rows of each hyperedge by class, those of nodes without one under null."""
        return self._read("counts").groupBy(EDGE, TARGET).agg(F.sum("n").alias("n")).where("n > 0")

    def edge_scores(self) -> DataFrame:
        """``edgeId, target, edge_score``: the share of each class in the hyperedge's rows."""
        size = F.sum("n").over(Window.partitionBy(EDGE))  # a row a class
        return self.counts().select(EDGE, TARGET, (F.col("n") / size).alias(EDGE_SCORE)).where(F.col(TARGET).isNotNull())

    def classify(self, arrivals: DataFrame) -> DataFrame:
        """``nodeId, target, node_score, label`` of arriving nodes, from the model's hyperedges alone."""
        return classify_new_nodes(arrivals, self.counts().select(EDGE), self.edge_scores())

    def learn(self, arrivals: DataFrame, incidence: DataFrame | None = None) -> ClassModel:
        """Take in ``arrivals(nodeId, members, arrived_at, label)``; return the new version, or this one if nothing is new.

        Every distinct hyperedge that a node joins adds a row. A node's class is its known label that arrived last;
        when that changes, all its rows change class. ``incidence`` is the table that the model was created from; it
        is only needed if nodes that were in it without a class may arrive.
        """
        known = self._read("memberships")
        fresh = cut_lineage(arrival_memberships(arrivals).join(known, [NODE, EDGE], "left_anti"), "new-memberships")
        labels = _settled(self._read("labels"))
        heard = settled_labels(arrivals).select(NODE, F.struct("age", TARGET).alias("_heard"))
        heard = heard.join(labels.select(NODE, F.struct("age", TARGET).alias("_held")), NODE, "left")
        heard = heard.where(F.col("_held").isNull() | (F.col("_heard") < F.col("_held")))
        heard = cut_lineage(heard.select(NODE, f"_heard.{TARGET}", "_heard.age", F.col(f"_held.{TARGET}").alias("_before")), "new-labels")
        if fresh.isEmpty() and heard.isEmpty():
            return self

        # Rows that were there before move from one class to another; new ones are added to the class that holds now.
        moved = heard.where(~F.col(TARGET).eqNullSafe(F.col("_before")))
        rows = known if incidence is None else known.unionByName(incidence.select(NODE, EDGE))
        rows = rows.join(moved, NODE)
        now = _settled(self._read("labels").unionByName(heard.select(NODE, TARGET, "age"))).select(NODE, TARGET)
        change = fresh.join(now, NODE, "left").select(EDGE, TARGET, F.lit(1).alias("n"))
        change = change.unionByName(rows.select(EDGE, TARGET, F.lit(1).alias("n")))
        change = change.unionByName(rows.select(EDGE, F.col("_before").alias(TARGET), F.lit(-1).alias("n")))
        tables = {
            "counts": change.groupBy(EDGE, TARGET).agg(F.sum("n").alias("n")).where("n <> 0"),
            "memberships": fresh.select(NODE, EDGE),
            "labels": heard.select(NODE, TARGET, "age"),
        }
        self.stored.write(self.version + 1, tables)
        return ClassModel(self.stored, self.version + 1)
