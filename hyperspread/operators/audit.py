"""Judging class scores: ranking quality per class, and training labels that their hyperedges contradict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperspread.class_model import settled_labels
from hyperspread.functions.ranking import rounded
from hyperspread.operators.degrees import edge_rows
from hyperspread.operators.multiclass import NODE_SCORE, arrival_memberships, fan_out_hot_keys, predicted_class
from hyperspread.operators.skew import join_splitting_hot
from hyperspread.schema import EDGE, NODE, TARGET
from hyperspread.session import cut_lineage

# Scores have 9 decimals, so they are whole numbers of billionths; a band holds 2^15 of these.
BILLION = 1_000_000_000
BAND_BITS = 15


def retrieval_quality(node_class_scores: DataFrame, judged: DataFrame, classes: DataFrame) -> DataFrame:
    """``target, positives, negatives, auc, average_precision`` for each class of ``classes(target)``.

    ``judged(nodeId, label)`` are the nodes to rank; one without a score for a class has score 0 there. Nodes
    are counted by class and score first. Running counts are then taken within bands of scores and over the
    bands, so no task sorts all scores of a class.
    """
    billionths = F.round(rounded(NODE_SCORE) * BILLION).cast("long")
    scored = node_class_scores.join(judged, NODE).select(TARGET, billionths.alias("_s"), (F.col(TARGET) == F.col("label")).cast("long").alias("_hit"))
    counts = scored.filter(F.col("_s") > 0).groupBy(TARGET, "_s").agg(F.sum("_hit").alias("_p"), F.sum(1 - F.col("_hit")).alias("_n"))
    counts = cut_lineage(counts.withColumn("_band", F.shiftright("_s", BAND_BITS)), "score-counts")

    higher = Window.partitionBy(TARGET).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(TARGET, "_band").agg(F.sum("_p").alias("_bp"), F.sum("_n").alias("_bn"))
    above = [F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"_above{c}") for c in ("_bp", "_bn")]
    within = Window.partitionBy(TARGET, "_band").orderBy(F.desc("_s"))
    ranked = counts.join(bands.select(TARGET, "_band", *above), [TARGET, "_band"])
    ranked = ranked.withColumn("_gp", F.col("_above_bp") + F.sum("_p").over(within)).withColumn("_gn", F.col("_above_bn") + F.sum("_n").over(within))
    hits = F.col("_p").cast("double")
    sums = ranked.groupBy(TARGET).agg(
        F.sum("_p").alias("_p"),
        F.sum("_n").alias("_n"),
        F.sum(hits * (F.col("_gn") - F.col("_n") / 2)).alias("_lost"),
        F.sum(hits * F.col("_gp") / (F.col("_gp") + F.col("_gn"))).alias("_precision"),
    )

    positives = judged.groupBy(F.col("label").alias(TARGET)).agg(F.count("*").alias("positives"))
    everyone = Window.partitionBy(F.lit(0))  # one row a class
    out = classes.join(positives, TARGET, "left").join(sums, TARGET, "left").na.fill(0)
    out = out.withColumn("negatives", F.sum("positives").over(everyone) - F.col("positives"))
    p, n = F.col("positives"), F.col("negatives")
    # Nodes with score 0 tie with each other below all others.
    p0, n0 = p - F.col("_p"), n - F.col("_n")
    won = F.col("_p").cast("double") * n - F.col("_lost") + p0.cast("double") * n0 / 2
    auc = F.when((p > 0) & (n > 0), won / (p.cast("double") * n))
    precision = F.when(p > 0, (F.col("_precision") + p0 * p / (p + n)) / p)
    return out.select(TARGET, "positives", "negatives", auc.alias("auc"), precision.alias("average_precision"))


def suspect_labels(incidence: DataFrame, seeds: DataFrame) -> DataFrame:
    """``nodeId, label, label_score, suggested, suggested_score``: seeds whose hyperedges favour another class.

    A seed's own rows are taken out of the class shares of its hyperedges, so its label cannot speak for itself.
    Scores are compared to 9 decimals; ties go to the smaller class.
    """
    seeds = seeds.select(NODE, F.col(TARGET).alias("label"))
    own = incidence.join(seeds, NODE).groupBy(NODE, "label", EDGE).agg(F.count("*").alias("_m"))
    own = cut_lineage(own, "seed-memberships")
    counts = own.groupBy(EDGE, F.col("label").alias(TARGET)).agg(F.sum("_m").alias("_c"))
    counts = cut_lineage(counts.join(edge_rows(incidence), EDGE), "edge-classes")

    pairs = join_splitting_hot(own, counts, EDGE, fan_out_hot_keys(own, counts, EDGE), spread_by=NODE)
    others = F.col("edge_degree") - F.col("_m")
    same = F.col(TARGET) == F.col("label")
    share = F.when(others > 0, (F.col("_c") - F.when(same, F.col("_m")).otherwise(0)) / others).otherwise(0.0)
    sums = pairs.groupBy(NODE, "label", TARGET).agg(F.sum(F.col("_m") * share).alias("_s"))
    rows = own.groupBy(NODE).agg(F.sum("_m").alias("_rows"))
    scores = sums.join(rows, NODE).withColumn("_s", F.col("_s") / F.col("_rows"))
    best = F.min(F.struct((-rounded("_s")).alias("order"), F.col(TARGET), F.col("_s").alias("score")))
    found = scores.groupBy(NODE, "label").agg(best.alias("_best"), F.max(F.when(same, F.col("_s"))).alias("label_score"))
    found = found.filter(-F.col("_best.order") > rounded("label_score"))
    return found.select(NODE, "label", "label_score", F.col("_best.target").alias("suggested"), F.col("_best.score").alias("suggested_score"))


def backtest(incidence: DataFrame, seeds: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``month, n, start_accuracy, refreshed_accuracy`` for each month with newly arrived nodes of known class.

    A node counts in the month in which it first arrives, with all hyperedges it ever joins. Its class is predicted
    from the hyperedges as they were at the start, and as they were after all nodes of earlier months had joined. Both
    come from one pass: each hyperedge's changes are added up to every month in which it is asked for.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(F.min("arrived_at")) / 86_400_000_000).cast("int"))
    nodes = arrivals.groupBy(NODE).agg((F.year(day) * 12 + F.month(day) - 1).alias("month"))
    nodes = nodes.join(settled_labels(arrivals).select(NODE, F.col(TARGET).alias("label")), NODE, "left")
    joined = cut_lineage(arrival_memberships(arrivals).join(nodes, NODE), "arrivals-by-month")

    old = incidence.join(joined.select(EDGE).distinct(), EDGE, "left_semi").join(seeds.select(NODE, TARGET), NODE, "left")
    changes = old.select(EDGE, F.lit(-1).alias("since"), TARGET).union(joined.select(EDGE, "month", "label"))
    changes = changes.groupBy(EDGE, "since", TARGET).agg(F.count("*").alias("n"))
    asked = joined.where(F.col("label").isNotNull()).select(NODE, EDGE, F.explode(F.array(F.lit(0), "month")).alias("by"))
    asked = cut_lineage(asked, "memberships-to-judge")
    # A hyperedge has at most a row for each month and class on either side.
    counts = asked.select(EDGE, "by").distinct().join(changes, EDGE).where(F.col("since") < F.col("by"))
    counts = counts.groupBy(EDGE, "by", TARGET).agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(EDGE, "by")))

    known = asked.join(counts.select(EDGE, "by").distinct(), [EDGE, "by"]).groupBy(NODE, "by").agg(F.count("*").alias("_m"))
    sums = asked.join(shares.where(F.col(TARGET).isNotNull()), [EDGE, "by"]).groupBy(NODE, "by", TARGET).agg(F.sum("share").alias("_s"))
    scores = sums.join(known, [NODE, "by"]).select(NODE, "by", TARGET, (F.col("_s") / F.col("_m")).alias(NODE_SCORE))
    winners = predicted_class(scores, group_cols=("by",)).select(NODE, "by", TARGET)

    truth = nodes.where(F.col("label").isNotNull())
    hits = winners.join(truth, NODE).where(F.col(TARGET) == F.col("label")).groupBy("month")
    hits = hits.agg(F.count_if(F.col("by") == 0).alias("start"), F.count_if(F.col("by") > 0).alias("refreshed"))
    months = truth.groupBy("month").agg(F.count("*").alias("n")).join(hits, "month", "left").na.fill(0)
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.select(name.alias("month"), "n", *[(F.col(c) / F.col("n")).alias(f"{c}_accuracy") for c in ("start", "refreshed")])
