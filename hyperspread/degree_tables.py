"""A stored incidence table with its degrees, which arrivals are merged into in place.

Each merge adds its new memberships and how many of them every node and hyperedge got. Degrees are sums over the
merges, so keeping them current costs work in proportion to the rows that a merge adds, not to the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.operators.multiclass import arrival_memberships
from hyperspread.schema import EDGE, NODE
from hyperspread.session import cut_lineage
from hyperspread.sources.versions import Versions

_SCHEMAS = {"memberships": f"{NODE} long, {EDGE} long", "node": f"{NODE} long, n long", "edge": f"{EDGE} long, n long"}


def _with_counts(rows: DataFrame) -> dict[str, DataFrame]:
    count = F.count("*").alias("n")
    return {"memberships": rows, "node": rows.groupBy(NODE).agg(count), "edge": rows.groupBy(EDGE).agg(count)}


@dataclass(frozen=True)
class DegreeTables:
    """The incidence table stored under a name, as it was after ``version`` merges."""

    stored: Versions
    version: int

    @classmethod
    def open(cls, spark: SparkSession, name: str, incidence: DataFrame | None = None) -> DegreeTables:
        """The current tables of that name; if there are none yet, they start from ``incidence``."""
        stored = Versions(spark, name, _SCHEMAS)
        version = stored.current()
        if version is None:
            if incidence is None:
                raise ValueError(f"there is no incidence table named {name}")
            stored.write(0, _with_counts(incidence.select(NODE, EDGE)))
            version = 0
        return cls(stored, version)

    def memberships(self) -> DataFrame:
        """``nodeId, edgeId``: the merged table."""
        return self.stored.read("memberships", 0, self.version)

    def degrees(self, kind: str) -> DataFrame:
        """``id, degree, added`` of every ``node`` or ``edge``: its rows, and how many of them merges have added."""
        start = self.stored.read(kind, 0, 0).toDF("id", "degree").withColumn("added", F.lit(0).cast("long"))
        more = self.stored.read(kind, 1, self.version).toDF("id", "degree").withColumn("added", F.col("degree"))
        return start.union(more).groupBy("id").agg(F.sum("degree").alias("degree"), F.sum("added").alias("added"))

    def merge(self, arrivals: DataFrame) -> DegreeTables:
        """Add each arriving node's hyperedges that are not stored; return these tables if there are none."""
        pairs = arrival_memberships(arrivals)
        stored = self.memberships().join(pairs.select(NODE).distinct(), NODE, "left_semi")
        fresh = cut_lineage(pairs.join(stored.distinct(), [NODE, EDGE], "left_anti"), "new-memberships")
        if fresh.isEmpty():
            return self
        self.stored.write(self.version + 1, _with_counts(fresh))
        return DegreeTables(self.stored, self.version + 1)
