"""Movie jobs: genres as multi-labels and a genre signal smoothed over users' ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.operators import binary as bn
from hyperspread.operators import builders as bd
from hyperspread.operators import multiclass as mc
from hyperspread.schema import NODE, PROP
from hyperspread.sources import read_table

GENRE_CTES = r"""
genre_parts AS (
    SELECT movieId, lower(regexp_replace(g, '^\s+|\s+$', '', 'g')) AS genre FROM movies, unnest(string_split(genres, '|')) AS t(g)
),
genre_pairs AS (SELECT DISTINCT movieId, genre FROM genre_parts WHERE genre <> ''),
genre_idx AS (
    SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS genre_index
    FROM (SELECT DISTINCT genre FROM genre_pairs)
)"""

MULTI_HOT_LABELS_SQL = (
    "WITH" + GENRE_CTES + "\nSELECT p.movieId, p.genre, i.genre_index FROM genre_pairs p JOIN genre_idx i ON p.genre = i.genre"
)


def multi_hot_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each movie's genres as indexed labels (split on '|', trimmed, lower-cased)."""
    return bd.multi_hot_labels(read_table(spark, tables, "movies"))


def genre_signal(movies: DataFrame, genre: str) -> DataFrame:
    """``nodeId, nodeProperty``: 1.0 for movies labelled ``genre``, 0.0 for every other movie."""
    tagged = bd.multi_hot_labels(movies).filter(F.col("genre") == F.lit(genre)).select("movieId").distinct()
    flagged = movies.select("movieId").join(tagged.withColumn("_hit", F.lit(1.0)), "movieId", "left")
    return flagged.select(F.col("movieId").alias(NODE), F.coalesce("_hit", F.lit(0.0)).alias(PROP))


MOVIE_GENRE_SPREAD_SQL = (
    "WITH"
    + GENRE_CTES
    + """,
signal AS (
    SELECT movieId AS nodeId,
           CASE WHEN movieId IN (SELECT movieId FROM genre_pairs WHERE genre = 'drama') THEN 1.0 ELSE 0.0 END AS nodeProperty
    FROM movies
),
inc AS (SELECT r.movieId AS nodeId, r.userId AS edgeId, s.nodeProperty FROM ratings r JOIN signal s ON r.movieId = s.nodeId),
edge_means AS (SELECT edgeId, avg(nodeProperty) AS r FROM inc GROUP BY edgeId)
SELECT i.nodeId AS movieId, avg(e.r) AS prediction FROM inc i JOIN edge_means e ON i.edgeId = e.edgeId GROUP BY i.nodeId"""
)


def movie_genre_spread(spark: SparkSession, tables: str, genre: str = "drama") -> DataFrame:
    """Each rated movie's share of its raters' movies that carry ``genre`` (one layer, all movies training)."""
    movies = read_table(spark, tables, "movies")
    incidence = bd.edges_from_interactions(read_table(spark, tables, "ratings"))
    prepared = bn.prepare_masked(incidence, genre_signal(movies, genre))
    hot = bn.hot_edges(prepared.groupBy("edgeId").agg(F.count(F.lit(1)).alias("n_rows")))
    return bn.one_layer(prepared, 1.0, hot, name="prediction").select(F.col(NODE).alias("movieId"), "prediction")


def movie_genre_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every genre spread at once: each rated movie's share, per genre, of its raters' movies with that genre.

    Returns ``movieId, genre, genre_index, score`` for scores above 0. All
    catalogued movies are training seeds of each of their genres (multi-label);
    ratings of movies missing from the catalogue are dropped. For one genre it
    equals ``movie_genre_spread``.
    """
    movies = read_table(spark, tables, "movies")
    genres = bd.multi_hot_labels(movies)
    ratings = read_table(spark, tables, "ratings").join(movies.select("movieId"), "movieId", "left_semi")
    incidence = bd.edges_from_interactions(ratings)
    seeds = genres.select(F.col("movieId").alias(NODE), F.col("genre_index").alias("target"))
    edge_scores = mc.class_edge_scores(incidence, seeds, multi_label=True)
    scores = mc.class_node_scores(incidence, edge_scores)
    names = genres.select("genre", F.col("genre_index").alias("target")).distinct()
    return scores.join(names, "target").select(
        F.col(NODE).alias("movieId"), "genre", F.col("target").alias("genre_index"), F.col("node_score").alias("score")
    )
