"""Builders: turn lists, links, ratings, texts and class names into incidence and label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.functions.ranking import global_rank
from hyperspread.functions.text import clean_name, strip_space, words
from hyperspread.operators.skew import find_hot_keys, join_splitting_hot
from hyperspread.schema import EDGE, NODE, require_columns


def edges_from_graph(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Directed links -> incidence: each target vertex is a hyperedge of its source vertices (repeats kept)."""
    require_columns(links, src, dst, what="links")
    return links.select(F.col(src).alias(NODE), F.col(dst).alias(EDGE))


def edges_from_interactions(interactions: DataFrame, item: str = "movieId", actor: str = "userId") -> DataFrame:
    """Interactions -> incidence: each actor (user) is a hyperedge of the items it touched; repeats kept."""
    require_columns(interactions, item, actor, what="interactions")
    return interactions.select(F.col(item).alias(NODE), F.col(actor).alias(EDGE))


def edges_from_lists(lists: DataFrame, key: str = "owner", members: str = "members", numbered: bool = True) -> DataFrame:
    """Adjacency lists -> incidence: one row per list element (repeats kept), one hyperedge per owner.

    With ``numbered`` the hyperedge id is the owner's 0-based position among all
    owners in ascending order (owners of empty lists still take a number); the
    position is computed on the list table before it is exploded, so no join is
    needed.
    """
    require_columns(lists, key, members, what="adjacency lists")
    if numbered:
        ranked = global_rank(lists.select(key, members), [F.asc(key)], name=EDGE, base=0)
        return ranked.select(F.explode(members).alias(NODE), EDGE, key)
    return lists.select(F.explode(members).alias(NODE), key)


def edges_from_text(texts: DataFrame, node: str = "textId", text: str = "text") -> DataFrame:
    """``<node>, token``: one row per word occurrence (maximal runs of letters, lower-cased)."""
    require_columns(texts, node, text, what="texts")
    return texts.select(node, F.explode(words(text)).alias("token"))


def vocabulary_topk(tokens: DataFrame, k: int = 1000) -> DataFrame:
    """``token, n, rank``: the ``k`` most frequent tokens (count desc, then token).

    The top-k is taken per task before a single merge, so at most ``k`` rows per
    task move; ranks are numbered over those ``k`` rows only.
    """
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("token")).limit(k)
    return global_rank(top, [F.desc("n"), F.asc("token")], name="rank").select(
        "token", "n", F.col("rank").cast("int").alias("rank")
    )


def label_index(rows: DataFrame, name_col: str) -> DataFrame:
    """``label, label_index, n``: class names (trimmed, lower-cased) numbered 0.. in ascending order."""
    names = rows.select(clean_name(name_col).alias("label")).filter(F.col("label").isNotNull())
    counts = names.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.asc("label")], name="label_index", base=0)
    return ranked.select("label", F.col("label_index").cast("int").alias("label_index"), "n")


def one_hot(rows: DataFrame, key: str, name_col: str, index: DataFrame) -> DataFrame:
    """``<key>, label_index, y_0..y_{k-1}``: wide indicator columns, one per class of ``index``.

    Only the class count reaches the driver.
    """
    k = index.count()
    named = rows.select(key, clean_name(name_col).alias("label"))
    joined = named.join(index.select("label", "label_index"), "label", "left")
    ys = [F.coalesce((F.col("label_index") == F.lit(i)).cast("long"), F.lit(0)).alias(f"y_{i}") for i in range(k)]
    return joined.select(key, "label_index", *ys)


def multi_hot_labels(items: DataFrame, key: str = "movieId", labels_col: str = "genres") -> DataFrame:
    """``<key>, genre, genre_index``: bar-delimited labels split, trimmed, lower-cased, indexed 0.. by name."""
    require_columns(items, key, labels_col, what="items")
    parts = items.select(key, F.explode(F.split(F.col(labels_col), r"\|")).alias("_g"))
    pairs = parts.select(key, F.lower(strip_space("_g")).alias("genre")).filter(F.col("genre") != F.lit("")).distinct()
    names = pairs.select("genre").distinct()
    index = global_rank(names, [F.asc("genre")], name="genre_index", base=0)
    return pairs.join(index.select("genre", F.col("genre_index").cast("int").alias("genre_index")), "genre").select(
        key, "genre", "genre_index"
    )


def dense_reindex(incidence: DataFrame, nodes: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """``nodeId, edgeId, node_index, edge_index``: consecutive 0-based ids.

    Node positions come from the node table's ids ascending, hyperedge positions
    from all distinct hyperedges ascending, numbered before rows of unknown nodes
    are dropped (so hyperedge indexes may have gaps). Hyperedges of over ``hot_rows``
    rows are split if they exceed a task's fair share.
    """
    require_columns(incidence, NODE, EDGE, what="incidence")
    node_ids = global_rank(nodes.select(NODE).distinct(), [F.asc(NODE)], name="node_index", base=0)
    edges = incidence.groupBy(EDGE).agg(F.count(F.lit(1)).alias("_n"))
    edge_ids = global_rank(edges, [F.asc(EDGE)], name="edge_index", base=0)
    hot = find_hot_keys(edge_ids, EDGE, "_n", hot_rows)
    known = incidence.select(NODE, EDGE).join(node_ids, NODE)
    return join_splitting_hot(known, edge_ids.drop("_n"), EDGE, hot, spread_by=NODE).select(
        NODE, EDGE, "node_index", "edge_index"
    )


def attach_features(nodes: DataFrame, features: DataFrame, cols: tuple[str, ...] = ("label",)) -> DataFrame:
    """Node rows with their feature vector (null when the node has none)."""
    return nodes.select(NODE, *cols).join(features.select(NODE, "features"), NODE, "left")


def edges_from_matrix_rows(rows: DataFrame, key: str = NODE, membership: str = "membership") -> DataFrame:
    """Dense membership rows -> incidence: one ``nodeId, edgeId`` row per array cell equal to 1.

    Each input row is one node with a 0/1 array over all hyperedges; the cell's
    0-based position is the hyperedge id. Exploding happens inside each task, so
    the dense form is never gathered anywhere.
    """
    require_columns(rows, key, membership, what="matrix rows")
    cells = rows.select(F.col(key).alias(NODE), F.posexplode(membership).alias(EDGE, "_v"))
    return cells.filter(F.col("_v") == F.lit(1)).select(NODE, F.col(EDGE).cast("long").alias(EDGE))


def tagged_union(train: DataFrame, test: DataFrame, flag: str = "train_set") -> DataFrame:
    """Rows of both inputs with a boolean ``flag``: true for ``train`` rows, false for ``test`` rows."""
    return train.withColumn(flag, F.lit(True)).unionByName(test.withColumn(flag, F.lit(False)))
