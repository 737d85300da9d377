"""Many layers of binary spreading over memberships that are stored in buckets.

The memberships are written twice: a row for each node lists its hyperedges, and a row for each hyperedge its nodes. Each
layer then joins node values to the first table and hyperedge means to the second. Neither table is shuffled
again, and the joins sort nodes and hyperedges rather than memberships: only values and partial sums move.

The list of a node or hyperedge with very many rows is stored in several slots, which lie in different buckets.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.schema import EDGE, NODE, PROP, require_columns
from hyperspread.session import cut_lineage, store_bucketed

VALUE = "value"
SLOT = "slot"
OTHERS = "others"
# A node or hyperedge has one slot for each so many of its rows.
SLOT_ROWS = 100_000
# A bucket holds about this many rows, unless there are fewer of them than shuffle partitions.
BUCKET_ROWS = 1_000_000


class StoredIncidence:
    """``rows(nodeId, edgeId)`` stored for spreading; repeated rows count as often as they occur.

    ``rows`` of this object are the stored ones. They keep a ``nodeProperty``, so that it needn't be joined to them again.
    """

    def __init__(self, rows: DataFrame, slot_rows: int = SLOT_ROWS, bucket_rows: int = BUCKET_ROWS):
        require_columns(rows, NODE, EDGE, what="incidence")
        self.slot_rows = slot_rows
        kept = [PROP] if PROP in rows.columns else []
        self.rows = rows = cut_lineage(rows.select(NODE, EDGE, *kept), "memberships")
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(partitions, rows.count() // bucket_rows)
        self.by_node = self._stored(rows, NODE, EDGE, buckets)
        self.by_edge = self._stored(rows, EDGE, NODE, buckets)

    def _slots(self, count: str) -> F.Column:
        return F.ceil(F.col(count) / self.slot_rows).cast("int")

    def _stored(self, rows: DataFrame, key: str, other: str, buckets: int) -> DataFrame:
        # Few keys can have more than slot_rows rows, so this side of the join is small.
        large = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > self.slot_rows)
        slot = F.coalesce(F.pmod(F.xxhash64(other), self._slots("n")), F.lit(0)).cast("int")
        placed = rows.join(F.broadcast(large), key, "left").select(key, slot.alias(SLOT), other)
        lists = placed.repartition(buckets, key, SLOT).groupBy(key, SLOT).agg(F.collect_list(other).alias(OTHERS))
        return store_bucketed(lists, f"memberships-by-{key.lower()}", [key, SLOT], buckets)

    def sent(self, values: DataFrame, table: DataFrame, key: str, other: str) -> DataFrame:
        """``other, value``: a row for each membership of the keys in ``values(key, value, pairs)``, with the key's value."""
        slots = F.explode(F.sequence(F.lit(0), self._slots("pairs") - 1)).alias(SLOT)
        return table.join(values.select(key, VALUE, slots), [key, SLOT]).select(F.explode(OTHERS).alias(other), VALUE)

    def _means(self, values: DataFrame, table: DataFrame, key: str, other: str) -> DataFrame:
        """``other, value, pairs``: the mean of its rows' values, without nulls, and how many rows it has."""
        return self.sent(values, table, key, other).groupBy(other).agg(F.avg(VALUE).alias(VALUE), F.count("*").alias("pairs"))

    def start(self, signals: DataFrame) -> DataFrame:
        """``nodeId, value, pairs`` of the stored nodes; those without a row in ``signals(nodeId, value)`` have a null value."""
        return self.sizes(self.by_node, NODE).join(signals, NODE, "left").select(NODE, VALUE, "pairs")

    @staticmethod
    def sizes(table: DataFrame, key: str) -> DataFrame:
        """``key, pairs``: how many rows each node or hyperedge has."""
        return table.groupBy(key).agg(F.sum(F.size(OTHERS)).alias("pairs"))

    def layer(self, values: DataFrame, alpha: float) -> DataFrame:
        """``nodeId, value, pairs, change`` after one more layer; a null value stays null."""
        edges = self._means(values, self.by_node, NODE, EDGE)
        means = self._means(edges, self.by_edge, EDGE, NODE).select(NODE, F.col(VALUE).alias("mean"))
        new = F.lit(1.0 - alpha) * F.col(VALUE) + F.lit(float(alpha)) * F.col("mean")
        return values.join(means, NODE, "left").select(NODE, new.alias(VALUE), "pairs", F.abs(new - F.col(VALUE)).alias("change"))


def blend(layers: list[F.Column], alpha: float) -> F.Column:
    """The value after the last of ``layers`` with ``alpha``, from the values before the first and after each with alpha 1.

    Each of n layers keeps 1 - alpha of a value and takes alpha from its mean. So of all ways through them, a share of
    C(n, k) * alpha^k * (1 - alpha)^(n - k) takes k means.
    """
    n = len(layers) - 1
    weights = [math.comb(n, k) * alpha**k * (1.0 - alpha) ** (n - k) for k in range(n + 1)]
    return reduce(add, [F.lit(w) * x for w, x in zip(weights, layers) if w])


def spread_stored(prepared: DataFrame, layers: int, alpha: float = 1.0, stored: StoredIncidence | None = None) -> DataFrame:
    """``nodeId, value`` after ``layers`` layers, equal to ``spread_layers`` up to rounding.

    ``prepared(nodeId, edgeId, nodeProperty)`` has one value per node. Pass ``stored`` to spread another signal over the
    same memberships; it must hold the nodes and hyperedges of ``prepared``.
    """
    if layers < 1:
        raise ValueError("layers must be at least 1")
    require_columns(prepared, NODE, EDGE, PROP, what="prepared rows")
    if stored is None:
        stored = StoredIncidence(prepared)
        prepared = stored.rows
    values = cut_lineage(stored.start(prepared.groupBy(NODE).agg(F.max(PROP).alias(VALUE))), "start")
    for k in range(1, layers + 1):
        values = stored.layer(values, alpha)
        if k < layers:
            values = cut_lineage(values)
    return values.select(NODE, VALUE)
