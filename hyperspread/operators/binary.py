"""Binary label spreading: one score per node, averaged node -> hyperedge -> node.

With prepared rows ``(nodeId, edgeId, nodeProperty)`` (one per membership, repeats
kept) a layer computes

    r(e)  = mean of x(v) over e's rows        (nulls skipped; null if none)
    m(v)  = mean of r(e) over v's rows
    x'(v) = (1 - alpha) * x(v) + alpha * m(v)  (a null x(v) stays null)

Both means are hash aggregations that combine map-side. The one join per layer
that attaches r(e) back to the rows splits hot hyperedges (see ``skew``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.operators.skew import HotKeys, find_hot_keys, join_splitting_hot
from hyperspread.operators.stored_layers import VALUE, StoredIncidence
from hyperspread.schema import EDGE, EDGE_PROP, NODE, PROP, TRAIN, require_columns
from hyperspread.session import cut_lineage

log = logging.getLogger(__name__)


def prepare_masked(incidence: DataFrame, signals: DataFrame) -> DataFrame:
    """Incidence rows joined to node signals, masked to the training set.

    Rows of nodes without a signal are dropped; repeats stay. With a
    ``training_set`` column the value is the signal for training nodes, 0 for the
    others and null when the signal or the flag is null. Values outside 0/1 pass.
    """
    require_columns(incidence, NODE, EDGE, what="incidence")
    require_columns(signals, NODE, PROP, what="node signals")
    has_flag = TRAIN in signals.columns
    sig = signals.select(NODE, PROP, *([TRAIN] if has_flag else []))
    joined = incidence.select(NODE, EDGE).join(sig, NODE)
    if not has_flag:
        return joined.select(NODE, EDGE, F.col(PROP).cast("double").alias(PROP))
    flag, prop = F.col(TRAIN), F.col(PROP).cast("double")
    masked = F.when(flag.isNull() | prop.isNull(), F.lit(None).cast("double")).when(flag, prop).otherwise(F.lit(0.0))
    return joined.select(NODE, EDGE, masked.alias(PROP), TRAIN)


def edge_scores(prepared: DataFrame) -> DataFrame:
    """Stage one: ``edgeId, edgeProperty, n_rows`` = mean of non-null values and row count per hyperedge."""
    require_columns(prepared, EDGE, PROP, what="prepared rows")
    return prepared.groupBy(EDGE).agg(F.avg(PROP).alias(EDGE_PROP), F.count(F.lit(1)).alias("n_rows"))


def hot_edges(scores: DataFrame, count_col: str = "n_rows") -> HotKeys:
    """Hyperedges too large for one task, from a table holding their row counts."""
    return find_hot_keys(scores, EDGE, count_col)


def _attach_edge_scores(rows: DataFrame, scores: DataFrame, hot: HotKeys | None) -> DataFrame:
    return join_splitting_hot(rows, scores.select(EDGE, EDGE_PROP), EDGE, hot, spread_by=NODE)


def node_scores(prepared: DataFrame, scores: DataFrame | None = None, hot: HotKeys | None = None) -> DataFrame:
    """Stage two: ``nodeId, prediction, n_edges`` = mean stage-one score over the node's rows.

    No null rule here: a node whose own value is null still gets the mean.
    """
    scores = edge_scores(prepared) if scores is None else scores
    joined = _attach_edge_scores(prepared.select(NODE, EDGE), scores, hot)
    return joined.groupBy(NODE).agg(F.avg(EDGE_PROP).alias("prediction"), F.countDistinct(EDGE).alias("n_edges"))


def one_layer(prepared: DataFrame, alpha: float = 1.0, hot: HotKeys | None = None, name: str = VALUE) -> DataFrame:
    """``nodeId, <name>`` after one layer: (1 - alpha) * own value + alpha * mean edge score."""
    scores = edge_scores(prepared)
    joined = _attach_edge_scores(prepared.select(NODE, EDGE, PROP), scores, hot)
    blended = F.lit(1.0 - alpha) * F.max(PROP) + F.lit(float(alpha)) * F.avg(EDGE_PROP)
    return joined.groupBy(NODE).agg(blended.alias(name))


def layer_rows(prepared: DataFrame, alpha: float = 1.0, hot: HotKeys | None = None) -> DataFrame:
    """One layer in row-preserving form: every prepared row with its edge score and its node's new value."""
    scores = edge_scores(prepared)
    values = one_layer(prepared, alpha, hot, name="_new")
    rows = _attach_edge_scores(prepared.select(NODE, EDGE, PROP), scores, hot)
    # _new already is (1 - alpha) * x + alpha * m for the row's node (x is constant per node).
    return rows.join(values, NODE).select(NODE, EDGE, EDGE_PROP, F.col("_new").alias(PROP))


class SpreadingState:
    """Prepared rows and their hot hyperedges, found once for all layers.

    Every layer joins node values to the rows on ``nodeId`` and edge means to
    the rows on ``edgeId``. The rows are read again by each layer rather than
    held in executor memory: measured, two cached copies in join partitioning
    cost more than the shuffles they save, and a lost executor then drops no
    cached blocks. Hot hyperedges are spread over buckets in the second join,
    so no task holds one of them whole.
    """

    def __init__(self, prepared: DataFrame, hot: HotKeys | None = None):
        require_columns(prepared, NODE, EDGE, PROP, what="prepared rows")
        rows = prepared.select(NODE, EDGE, PROP)
        self.hot = hot if hot is not None else hot_edges(rows.groupBy(EDGE).agg(F.count(F.lit(1)).alias("n_rows")))
        self.rows = rows.select(NODE, EDGE)
        self.start = rows.groupBy(NODE).agg(F.max(PROP).alias(VALUE))

    def layer(self, values: DataFrame, alpha: float) -> DataFrame:
        """Values ``nodeId, value`` after one more layer."""
        edge_means = self.rows.join(values, NODE).groupBy(EDGE).agg(F.avg(VALUE).alias("_r"))
        joined = join_splitting_hot(self.rows, edge_means, EDGE, self.hot, spread_by=NODE)
        node_means = joined.groupBy(NODE).agg(F.avg("_r").alias("_m"))
        new = F.lit(1.0 - alpha) * F.col(VALUE) + F.lit(float(alpha)) * F.col("_m")
        return values.join(node_means, NODE, "left").select(NODE, new.alias(VALUE))


def spread_layers(
    prepared: DataFrame, layers: int, alpha: float = 1.0, state: SpreadingState | None = None
) -> DataFrame:
    """``nodeId, value`` after ``layers`` layers.

    A layer uses the values before it twice, so they are stored after each one; else the plan would double.
    """
    if layers < 1:
        raise ValueError("layers must be at least 1")
    if layers == 1 and state is None:
        return one_layer(prepared, alpha)
    state = state or SpreadingState(prepared)
    values = state.start
    for k in range(1, layers + 1):
        values = state.layer(values, alpha)
        if k < layers:
            values = cut_lineage(values)
    return values


def spread_until_converged(
    prepared: DataFrame, alpha: float = 0.5, tolerance: float = 1e-6, max_layers: int = 50
) -> DataFrame:
    """Blended layers until the largest change of a non-null node value drops below ``tolerance``.

    Returns ``nodeId, value, layers``. The memberships are stored once in the order in which the layers join them. Each
    layer's values are stored with their change, so the plan stays one layer deep.
    """
    stored = StoredIncidence(prepared)
    values = cut_lineage(stored.start(stored.rows.groupBy(NODE).agg(F.max(PROP).alias(VALUE))), "values")
    run = 0
    for run in range(1, max_layers + 1):
        values = cut_lineage(stored.layer(values, alpha), "values")
        change = values.agg(F.max("change")).first()[0]
        if change is None or change < tolerance:
            break
    return values.select(NODE, VALUE, F.lit(run).cast("int").alias("layers"))


def spread_changes(prepared: DataFrame, alpha: float = 0.5, tolerance: float = 1e-6, max_layers: int = 50) -> DataFrame:
    """As :func:`spread_until_converged`, but in each layer only nodes whose value has moved send anything.

    A node remembers the value that it sent last. It sends the difference once that exceeds ``tolerance`` /
    ``max_layers``, so all that is never sent adds up to less than ``tolerance``. Nodes with value 0 send nothing at first,
    and in late layers most are at rest. Returns ``nodeId, value, layers``.
    """
    live = StoredIncidence(prepared.where(F.col(PROP).isNotNull()))
    edges = cut_lineage(live.sizes(live.by_edge, EDGE), "edge-rows")
    zero = F.lit(0.0)
    values = prepared.groupBy(NODE).agg(F.max(PROP).alias(VALUE))
    values = values.join(live.sizes(live.by_node, NODE).withColumnRenamed("pairs", "_rows"), NODE, "left")
    values = cut_lineage(values.select(NODE, VALUE, "_rows", zero.alias("_sent"), zero.alias("_mean"), zero.alias("_change")), "values")
    moved = F.abs(F.col(VALUE) - F.col("_sent")) > tolerance / max_layers
    run = 0
    for run in range(1, max_layers + 1):
        sent = values.where(moved).select(NODE, (F.col(VALUE) - F.col("_sent")).alias(VALUE), F.col("_rows").alias("pairs"))
        edge_moves = live.sent(sent, live.by_node, NODE, EDGE).groupBy(EDGE).agg(F.sum(VALUE).alias(VALUE)).join(edges, EDGE)
        edge_moves = edge_moves.select(EDGE, (F.col(VALUE) / F.col("pairs")).alias(VALUE), "pairs")
        moves = live.sent(edge_moves, live.by_edge, EDGE, NODE).groupBy(NODE).agg(F.sum(VALUE).alias("_d"))
        mean = F.col("_mean") + F.coalesce(F.col("_d") / F.col("_rows"), zero)
        new = F.lit(1.0 - alpha) * F.col(VALUE) + F.lit(float(alpha)) * mean
        values = values.join(moves, NODE, "left").select(
            NODE, new.alias(VALUE), "_rows", F.when(moved, F.col(VALUE)).otherwise(F.col("_sent")).alias("_sent"),
            mean.alias("_mean"), F.abs(new - F.col(VALUE)).alias("_change"),
        )
        values = cut_lineage(values, "values")
        change, ahead = values.agg(F.max("_change"), F.count_if(moved)).first()
        log.debug("layer %d: largest change %s, %d nodes will send theirs", run, change, ahead)
        if change is None or change < tolerance:
            break
    return values.select(NODE, VALUE, F.lit(run).cast("int").alias("layers"))


def explain_nodes(prepared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per chosen node and hyperedge: ``multiplicity, edge_members, edgeProperty, contribution``.

    contribution = multiplicity * edgeProperty / (the node's rows whose hyperedge
    score is non-null), so a node's contributions sum to its stage-two score.
    The per-node total is an aggregate joined back, not a window, so a node with
    very many hyperedges is not held by one task.
    """
    scores = edge_scores(prepared)
    # Not a semi join: Spark would move that below the partitioning of ``prepared``.
    chosen = prepared.select(NODE, EDGE).join(nodes.select(NODE).distinct(), NODE)
    pairs = chosen.groupBy(NODE, EDGE).agg(F.count(F.lit(1)).alias("multiplicity"))
    hot = hot_edges(pairs.groupBy(EDGE).agg(F.count(F.lit(1)).alias("n_rows")))
    scores = scores.select(EDGE, EDGE_PROP, F.col("n_rows").alias("edge_members"))
    scored = join_splitting_hot(pairs, scores, EDGE, hot, spread_by=NODE)
    if hot.partitions:
        scored = scored.repartition(hot.partitions, NODE)  # serves the totals and the join with them
    totals = scored.groupBy(NODE).agg(
        F.sum(F.when(F.col(EDGE_PROP).isNotNull(), F.col("multiplicity"))).alias("_k")
    )
    return scored.join(totals, NODE).select(
        NODE,
        EDGE,
        "multiplicity",
        "edge_members",
        EDGE_PROP,
        (F.col("multiplicity") * F.col(EDGE_PROP) / F.col("_k")).alias("contribution"),
    )
