"""Binary jobs: mask a 0/1 signal to training nodes, spread it, evaluate and explain it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.functions.ranking import global_rank, seeded_key
from hyperspread.model import HypergraphAverager, HypergraphAveragerModel
from hyperspread.operators import binary as bn
from hyperspread.operators.degrees import edge_rows
from hyperspread.operators.multiclass import arrival_memberships
from hyperspread.operators.skew import HotKeys, dealt_by
from hyperspread.operators.stored_layers import StoredIncidence, blend, spread_stored
from hyperspread.operators.validate import binary_problems
from hyperspread.schema import EDGE, EDGE_PROP, NODE, PROP, TRAIN
from hyperspread.session import cut_lineage, scratch_path
from hyperspread.sources import read_table

# Prepared rows: memberships of nodes with a signal, masked to the training set.
PREPARED_CTE = """
prepared AS (
    SELECT m.nodeId, m.edgeId,
           CASE WHEN s.training_set IS NULL OR s.nodeProperty IS NULL THEN NULL
                WHEN s.training_set THEN s.nodeProperty ELSE 0.0 END AS nodeProperty,
           s.training_set
    FROM memberships m JOIN node_signal s ON m.nodeId = s.nodeId
),
edge_scores AS (SELECT edgeId, avg(nodeProperty) AS edgeProperty, count(*) AS n_rows FROM prepared GROUP BY edgeId),
node_means AS (
    SELECT p.nodeId, avg(e.edgeProperty) AS m, max(p.nodeProperty) AS own, count(DISTINCT p.edgeId) AS n_edges
    FROM prepared p JOIN edge_scores e ON p.edgeId = e.edgeId GROUP BY p.nodeId
)"""


def layers_sql(layers: int, alpha: float, prefix: str = "x") -> str:
    """CTEs ``<prefix>1 .. <prefix><layers>`` (nodeId, value) of repeated blended layers over ``prepared``."""
    a, b = repr(float(alpha)), repr(1.0 - float(alpha))
    x = prefix
    parts = [f"{x}1 AS (SELECT nodeId, {b} * own + {a} * m AS value FROM node_means)"]
    for k in range(2, layers + 1):
        parts.append(
            f"""{x}rows{k} AS (SELECT p.nodeId, p.edgeId, v.value FROM prepared p JOIN {x}{k - 1} v ON p.nodeId = v.nodeId),
{x}r{k} AS (SELECT edgeId, avg(value) AS r FROM {x}rows{k} GROUP BY edgeId),
{x}{k} AS (SELECT q.nodeId, {b} * max(q.value) + {a} * avg(e.r) AS value
         FROM {x}rows{k} q JOIN {x}r{k} e ON q.edgeId = e.edgeId GROUP BY q.nodeId)"""
        )
    return ",\n".join(parts)


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "memberships"), read_table(spark, tables, "node_signal")


def _prepared(spark: SparkSession, tables: str) -> DataFrame:
    memberships, signals = _inputs(spark, tables)
    return bn.prepare_masked(dealt_by(memberships, NODE), signals)


def _hot(spark: SparkSession, tables: str) -> HotKeys:
    """The largest hyperedges by all their rows, so that counting needs no join with the signals."""
    memberships = read_table(spark, tables, "memberships")
    return bn.hot_edges(memberships.groupBy(EDGE).agg(F.count(F.lit(1)).alias("n_rows")))


PREPARE_MASKED_SQL = "WITH" + PREPARED_CTE + "\nSELECT nodeId, edgeId, nodeProperty, training_set FROM prepared"


def prepare_masked(spark: SparkSession, tables: str) -> DataFrame:
    """Incidence rows of nodes with a signal; the signal zeroed outside the training set."""
    return _prepared(spark, tables)


EDGE_SCORES_SQL = "WITH" + PREPARED_CTE + "\nSELECT edgeId, edgeProperty, n_rows FROM edge_scores"


def edge_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Stage one: each hyperedge's mean masked signal and its prepared row count."""
    return bn.edge_scores(_prepared(spark, tables))


NODE_SCORES_SQL = "WITH" + PREPARED_CTE + "\nSELECT nodeId, m AS prediction, n_edges FROM node_means"


def node_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Stage two: each node's mean of its hyperedges' stage-one scores, and its distinct hyperedges."""
    prepared = _prepared(spark, tables)
    return bn.node_scores(prepared, hot=_hot(spark, tables))


SPREAD_BINARY_SIGNAL_SQL = "WITH" + PREPARED_CTE + ",\n" + layers_sql(1, 1.0) + "\nSELECT nodeId, value AS prediction FROM x1"


def spread_binary_signal(spark: SparkSession, tables: str) -> DataFrame:
    """Whole binary job: mask, spread one layer, one prediction per node."""
    prepared = _prepared(spark, tables)
    return bn.one_layer(prepared, 1.0, _hot(spark, tables), name="prediction")


LAYER_ROWS_SQL = (
    "WITH"
    + PREPARED_CTE
    + ",\n"
    + layers_sql(1, 1.0)
    + """
SELECT p.nodeId, p.edgeId, e.edgeProperty, x.value AS nodeProperty
FROM prepared p JOIN edge_scores e ON p.edgeId = e.edgeId JOIN x1 x ON p.nodeId = x.nodeId"""
)


def layer_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One layer in row-preserving form: every prepared row with its edge score and new node value."""
    prepared = _prepared(spark, tables)
    return bn.layer_rows(prepared, 1.0, _hot(spark, tables))


LAYER_BLEND_SQL = "WITH" + PREPARED_CTE + ",\n" + layers_sql(1, 0.5) + "\nSELECT nodeId, value FROM x1"


def layer_blend(spark: SparkSession, tables: str) -> DataFrame:
    """One layer keeping half of each node's own value and taking half from its hyperedges."""
    prepared = _prepared(spark, tables)
    return bn.one_layer(prepared, 0.5, _hot(spark, tables))


LAYERS_2_SQL = "WITH" + PREPARED_CTE + ",\n" + layers_sql(2, 1.0) + "\nSELECT nodeId, value FROM x2"


def layers_2(spark: SparkSession, tables: str) -> DataFrame:
    """Two layers of spreading with alpha 1."""
    return bn.spread_layers(_prepared(spark, tables), 2, 1.0)


LAYERS_3_SQL = "WITH" + PREPARED_CTE + ",\n" + layers_sql(3, 1.0) + "\nSELECT nodeId, value FROM x3"


def layers_3(spark: SparkSession, tables: str) -> DataFrame:
    """Three layers of spreading with alpha 1."""
    return spread_stored(_prepared(spark, tables), 3, 1.0)


def layers_8(spark: SparkSession, tables: str) -> DataFrame:
    """Eight layers of spreading with alpha 0.5, over memberships stored once in the order that the layers join them."""
    return spread_stored(_prepared(spark, tables), 8, 0.5)


def spread_until_converged(spark: SparkSession, tables: str) -> DataFrame:
    """Blended layers (alpha 0.5) until node values change by less than 1e-6, at most 50 layers."""
    return bn.spread_until_converged(_prepared(spark, tables), alpha=0.5, tolerance=1e-6, max_layers=50)


def spread_changes(spark: SparkSession, tables: str) -> DataFrame:
    """As spread_until_converged, within its tolerance, with only those papers sending values whose value has moved."""
    return bn.spread_changes(_prepared(spark, tables))


EXPLAIN_NODES_SQL = (
    "WITH"
    + PREPARED_CTE
    + """,
pairs AS (SELECT nodeId, edgeId, count(*) AS multiplicity FROM prepared GROUP BY nodeId, edgeId),
scored_rows AS (
    SELECT p.nodeId, count(e.edgeProperty) AS k FROM prepared p JOIN edge_scores e ON p.edgeId = e.edgeId GROUP BY p.nodeId
)
SELECT p.nodeId, p.edgeId, p.multiplicity, e.n_rows AS edge_members, e.edgeProperty,
       p.multiplicity * e.edgeProperty / k.k AS contribution
FROM pairs p JOIN edge_scores e ON p.edgeId = e.edgeId JOIN scored_rows k ON p.nodeId = k.nodeId"""
)


def explain_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Each hyperedge behind every signalled node's score and its contribution to it."""
    memberships, signals = _inputs(spark, tables)
    prepared = bn.prepare_masked(dealt_by(memberships, NODE), signals)
    return bn.explain_nodes(prepared, signals.select(NODE))


RETRIEVAL_RANKING_SQL = (
    "WITH"
    + PREPARED_CTE
    + ",\n"
    + layers_sql(1, 1.0)
    + """,
kept AS (
    SELECT x.nodeId, x.value AS prediction, s.nodeProperty AS truth
    FROM x1 x JOIN node_signal s ON x.nodeId = s.nodeId
    WHERE s.training_set = false AND x.value IS NOT NULL
)
SELECT nodeId, prediction, truth, row_number() OVER (ORDER BY round(prediction, 13) DESC, nodeId ASC) AS rank FROM kept"""
)


def retrieval_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Non-training nodes ranked by spread score next to their true signal; ties go to the smaller node id.

    Scores are compared to 13 decimals: closer than that they differ only by the order of summing.
    """
    memberships, signals = _inputs(spark, tables)
    prepared = bn.prepare_masked(memberships, signals)
    predictions = bn.one_layer(prepared, 1.0, _hot(spark, tables), name="prediction")
    kept = predictions.join(signals.filter(F.col(TRAIN) == F.lit(False)).select(NODE, F.col(PROP).alias("truth")), NODE)
    kept = kept.filter(F.col("prediction").isNotNull())
    return global_rank(kept, [F.desc(F.round("prediction", 13)), F.asc(NODE)], name="rank").select(
        NODE, "prediction", "truth", "rank"
    )


TUNE_LAYERS_ALPHA_SQL = (
    "WITH"
    + PREPARED_CTE
    + ",\n"
    + layers_sql(3, 0.5, prefix="h")
    + ",\n"
    + layers_sql(3, 1.0)
    + """,
truth AS (
    SELECT nodeId, nodeProperty FROM node_signal WHERE training_set = false AND nodeProperty IN (0.0, 1.0)
),
settings AS (
    SELECT 1 AS layers, 0.5 AS alpha, nodeId, value FROM h1 UNION ALL
    SELECT 2, 0.5, nodeId, value FROM h2 UNION ALL
    SELECT 3, 0.5, nodeId, value FROM h3 UNION ALL
    SELECT 1, 1.0, nodeId, value FROM x1 UNION ALL
    SELECT 2, 1.0, nodeId, value FROM x2 UNION ALL
    SELECT 3, 1.0, nodeId, value FROM x3
)
SELECT CAST(s.layers AS INTEGER) AS layers, CAST(s.alpha AS DOUBLE) AS alpha,
       avg(abs(s.value - t.nodeProperty)) AS mae, count(*) AS n
FROM settings s JOIN truth t ON s.nodeId = t.nodeId WHERE s.value IS NOT NULL
GROUP BY s.layers, s.alpha"""
)


def tune_layers_alpha(spark: SparkSession, tables: str) -> DataFrame:
    """Mean absolute error on held-out 0/1 nodes for layers 1-3 and alpha 0.5 / 1.

    The memberships are spread over three times: what a setting gives is a weighted sum of these layers' values.
    """
    memberships, signals = _inputs(spark, tables)
    prepared = bn.prepare_masked(dealt_by(memberships, NODE), signals)
    judged = signals.filter((F.col(TRAIN) == F.lit(False)) & F.col(PROP).isin(0.0, 1.0)).select(NODE, F.col(PROP).alias("_t"))
    stored = StoredIncidence(prepared)
    values = cut_lineage(stored.start(stored.rows.groupBy(NODE).agg(F.max(PROP).alias(bn.VALUE))), "start")
    judged = judged.join(values.select(NODE, F.col(bn.VALUE).alias("_0")), NODE)
    for layer in (1, 2, 3):
        values = cut_lineage(stored.layer(values, 1.0))
        judged = judged.join(values.select(NODE, F.col(bn.VALUE).alias(f"_{layer}")), NODE)
    settings = []
    for alpha in (0.5, 1.0):
        for layers in (1, 2, 3):
            error = F.abs(blend([F.col(f"_{k}") for k in range(layers + 1)], alpha) - F.col("_t"))
            mae, n = F.avg(error).alias("mae"), F.count(error).alias("n")
            settings.append(F.struct(F.lit(layers).alias("layers"), F.lit(alpha).alias("alpha"), mae, n))
    return judged.agg(F.array(*settings).alias("settings")).select(F.inline("settings"))


CAPPED_EDGE_SPREAD_SQL = PREPARED_CTE.replace(
    "FROM memberships m JOIN node_signal s ON m.nodeId = s.nodeId",
    "FROM memberships m JOIN node_signal s ON m.nodeId = s.nodeId\n    WHERE m.edgeId IN (SELECT edgeId FROM memberships GROUP BY edgeId HAVING count(*) <= 10000)",
)
CAPPED_EDGE_SPREAD_SQL = "WITH" + CAPPED_EDGE_SPREAD_SQL + ",\n" + layers_sql(1, 1.0) + "\nSELECT nodeId, value AS prediction FROM x1"


def capped_edge_spread(spark: SparkSession, tables: str, cap: int = 10_000) -> DataFrame:
    """One-layer binary spreading that first removes hyperedges with more than ``cap`` rows."""
    memberships, signals = _inputs(spark, tables)
    # Hyperedges over the cap are few, so the rows needn't be shuffled to find theirs.
    oversized = edge_rows(memberships).filter(F.col("edge_degree") > F.lit(cap)).select(EDGE)
    prepared = bn.prepare_masked(memberships.join(oversized, EDGE, "left_anti"), signals)
    return bn.one_layer(prepared, 1.0, None, name="prediction")


FIT_EDGE_MODEL_SQL = (
    "WITH"
    + PREPARED_CTE
    + ",\n"
    + layers_sql(1, 1.0)
    + """
SELECT p.edgeId, avg(x.value) AS edgeProperty FROM prepared p JOIN x1 x ON p.nodeId = x.nodeId GROUP BY p.edgeId"""
)


def fit_edge_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the two-layer hyperedge model, save it, and return the reloaded hyperedge scores."""
    model = HypergraphAverager(layers=2, alpha=1.0).fit(_prepared(spark, tables))
    path = scratch_path(spark, "edge-model")
    model.write().overwrite().save(path)
    return HypergraphAveragerModel.load(path).edge_scores


def one_layer_model(spark: SparkSession, tables: str) -> HypergraphAveragerModel:
    """The one-layer hyperedge model fitted on the masked signals."""
    return HypergraphAverager(layers=1).fit(_prepared(spark, tables))


PREDICT_KNOWN_SQL = (
    "WITH"
    + PREPARED_CTE
    + """
SELECT m.nodeId, avg(e.edgeProperty) AS prediction
FROM memberships m JOIN edge_scores e ON m.edgeId = e.edgeId GROUP BY m.nodeId"""
)


def predict_known(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the one-layer hyperedge model to every node of the incidence table."""
    memberships = read_table(spark, tables, "memberships")
    model = one_layer_model(spark, tables)
    model.hot = _hot(spark, tables)
    return model.transform(memberships)


PREDICT_NEW_NODES_SQL = (
    "WITH"
    + PREPARED_CTE
    + """,
arrival_pairs AS (SELECT DISTINCT a.nodeId, u.edgeId FROM arrivals a, unnest(a.members) AS u(edgeId))
SELECT p.nodeId, avg(e.edgeProperty) AS prediction
FROM arrival_pairs p JOIN edge_scores e ON p.edgeId = e.edgeId GROUP BY p.nodeId"""
)


def predict_new_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Score newly arrived nodes from the distinct hyperedges they join, with the one-layer model."""
    model = one_layer_model(spark, tables)
    return model.transform(arrival_memberships(read_table(spark, tables, "arrivals")))


ONE_VS_REST_SQL = """
SELECT nodeId, CASE WHEN isnan(CAST(CAST(label AS VARCHAR) AS DOUBLE)) THEN NULL WHEN label = 0 THEN 1.0 ELSE 0.0 END AS nodeProperty FROM node_labels"""


def one_vs_rest(spark: SparkSession, tables: str, k: int = 0) -> DataFrame:
    """Binary signal from the class table: 1 for class ``k``, 0 for another known class, null when unknown."""
    labels = read_table(spark, tables, "node_labels")
    value = F.when(F.isnan("label"), F.lit(None).cast("double")).when(F.col("label") == F.lit(float(k)), 1.0).otherwise(0.0)
    return labels.select(NODE, value.alias(PROP))


TRAIN_SPLIT_SQL = """
WITH ordered AS (
    SELECT nodeId, row_number() OVER (ORDER BY md5('42:' || CAST(nodeId AS VARCHAR)), nodeId) AS pos,
           count(*) OVER () AS n
    FROM node_labels
)
SELECT nodeId, pos <= ceil(n / 10.0) AS training_set FROM ordered"""


def train_split(spark: SparkSession, tables: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """Flag exactly ceil(fraction * n) nodes as training, chosen by a seeded hash of the node id."""
    labels = read_table(spark, tables, "node_labels").select(NODE)
    n = labels.count()
    quota = math.ceil(n * fraction - 1e-9)
    ranked = global_rank(labels, [F.asc(seeded_key(seed, NODE)), F.asc(NODE)], name="_pos")
    return ranked.select(NODE, (F.col("_pos") <= F.lit(quota)).alias(TRAIN))


VALIDATE_BINARY_SQL = """
SELECT nodeId, nodeProperty, CASE WHEN nodeProperty IS NULL THEN 'null' ELSE 'not_binary' END AS problem
FROM node_signal WHERE nodeProperty IS NULL OR isnan(CAST(CAST(nodeProperty AS VARCHAR) AS DOUBLE)) OR nodeProperty NOT IN (0.0, 1.0)"""


def validate_binary(spark: SparkSession, tables: str) -> DataFrame:
    """Signals that are null or not 0/1, written to a quarantine table and returned."""
    signals = read_table(spark, tables, "node_signal")
    path = scratch_path(spark, "quarantine")
    _, bad = binary_problems(signals, quarantine=path)
    return bad


SCORE_ARRIVALS_STREAM_SQL = PREDICT_NEW_NODES_SQL


def score_arrivals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the one-layer model, then score the arrivals table read as a stream.

    The stream runs until every available file is processed; its output table is
    returned. Rerunning with the same checkpoint would add nothing.
    """
    from hyperspread.sources.tables import table_path
    from hyperspread.streaming.arrivals import scored_arrivals, start_arrival_scoring

    base = scratch_path(spark, "arrival-scores")
    model_path = f"{base}/model"
    one_layer_model(spark, tables).write().overwrite().save(model_path)
    # A glob keeps the file source working whether the table is one file or a folder of files.
    source = table_path(tables, "arrivals")[:-1] + "[t]"
    query = start_arrival_scoring(spark, source, model_path, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return scored_arrivals(spark, f"{base}/out")
