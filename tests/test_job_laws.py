"""Laws between whole jobs on the smallest shared tables."""

import os

from pyspark.sql import functions as F

from hyperspread.plans import movie_jobs as mj
from hyperspread.plans import text_jobs as tj
from tests.helpers import close


def test_all_genres_at_once_equal_the_one_genre_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    one = {r["movieId"]: r["prediction"] for r in mj.movie_genre_spread(spark, folder).collect()}
    many = mj.movie_genre_scores(spark, folder)
    drama = {r["movieId"]: r["score"] for r in many.filter(F.col("genre") == "drama").collect()}
    assert drama and all(close(one[k], v) for k, v in drama.items())
    assert all(v == 0 for k, v in one.items() if k not in drama)
    per_movie = many.groupBy("movieId").agg(F.max("score").alias("m")).collect()
    assert all(0 < r["m"] <= 1 for r in per_movie)


def test_subword_sentiment_reports_both_sets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = {r["train_set"]: (r["accuracy"], r["n"]) for r in tj.sentiment_subword_accuracy(spark, folder).collect()}
    words = {r["train_set"]: (r["accuracy"], r["n"]) for r in tj.sentiment_spread_accuracy(spark, folder).collect()}
    assert set(out) == {True, False}
    assert all(0.0 <= a <= 1.0 for a, _ in out.values())
    assert {k: n for k, (_, n) in out.items()} == {k: n for k, (_, n) in words.items()}
