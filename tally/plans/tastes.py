"""What users like, and how movies fare once it no longer matters who rated them.

Both reports look at the current rating of each user for each movie id, if it is from 0.5 to 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.aggregates import busy_keys
from tally.operators.latest import one_movie_per_id
from tally.operators.offsets import item_offsets
from tally.operators.ranking import check_k, top_k_per_group
from tally.operators.tokens import genre_set
from tally.plans.catalog import ONE_MOVIE_GENRES_SQL
from tally.plans.snapshots import LATEST_RATINGS_SQL, latest_ratings
from tally.sources.tables import read_table


def _valid_ratings(ratings: DataFrame) -> DataFrame:
    return latest_ratings(ratings).where(F.col("rating").between(0.5, 5)).select("user_id", "movie_id", "rating")


def user_genre_tastes(
    movies: DataFrame, ratings: DataFrame, k: int = 3, min_ratings: int = 5, many: int = 100_000,
) -> DataFrame:
    """``(user_id, rank, genre, n_ratings, avg_rating, user_avg)``: the K genres that each user rates highest.

    A rating of a catalog movie counts for each of its genres, and once for ``user_avg``, also without any genre. Genres need
    ``min_ratings`` ratings by the user; ties go to the genre with more of them, then to the smaller name.

    Ratings are shuffled by user once, and every step works on them in place. Those of users with more than ``many``
    ratings would crowd single tasks, so each step shuffles them by keys of its own.
    """
    check_k(k)
    # The null entry stands for the user's ratings as a whole, so one aggregate gives both means.
    genres = F.concat(F.coalesce(genre_set("genres"), F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    listed = one_movie_per_id(movies).select("movie_id", genres.alias("genres"))

    def tastes(rows: DataFrame) -> DataFrame:
        means = _valid_ratings(rows).join(listed, "movie_id").select(
            "user_id", "rating", F.explode("genres").alias("genre")).groupBy("user_id", "genre").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("genre")]
        # In the order of the ranking, so that one sort serves both.
        every_row = Window.partitionBy("user_id").orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        overall = F.max(F.when(F.col("genre").isNull(), F.col("avg_rating"))).over(every_row)
        known = means.withColumn("user_avg", overall).where(F.col("genre").isNotNull() & (F.col("n_ratings") >= min_ratings))
        return top_k_per_group(known, ["user_id"], order, k).select(
            "user_id", "rank", "genre", "n_ratings", "avg_rating", "user_avg")

    busy = F.broadcast(busy_keys(ratings, "user_id", many))
    is_busy = F.col("user_id").eqNullSafe(F.col("busy"))
    usual, most_active = (ratings.join(busy, is_busy, how) for how in ("left_anti", "left_semi"))
    return tastes(usual.repartition("user_id")).union(tastes(most_active))


USER_GENRE_TASTES_SQL = f"""
WITH {ONE_MOVIE_GENRES_SQL},
r AS (SELECT l.* FROM ({LATEST_RATINGS_SQL}) l SEMI JOIN movies USING (movie_id) WHERE rating BETWEEN 0.5 AND 5),
u AS (SELECT user_id, avg(rating) AS user_avg FROM r GROUP BY 1),
g AS (SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM r JOIN mg USING (movie_id) GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, n_ratings DESC, genre) AS INTEGER) AS rank,
       genre, n_ratings, avg_rating, user_avg
FROM g JOIN u USING (user_id) QUALIFY rank <= 3
"""


def run_user_genre_tastes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_genre_tastes(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "ratings"))


def adjusted_movie_scores(ratings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``(movie_id, n_ratings, avg_rating, score)``: movies scored as if strict and lenient users had rated all alike.

    Around the mean m of all ratings, every user has a leaning and every movie an offset. They are fitted together by least
    squares, drawn to zero by ``penalty`` times their squares; ``score`` is m plus the movie's offset. A movie with
    few ratings therefore stays close to m. Ids need not be in the catalog.
    """
    used = _valid_ratings(ratings).checkpoint()
    mean = used.agg(F.avg("rating")).first()[0]
    rows = used.select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("item"), (F.col("rating") - F.lit(mean)).alias("value"))
    offsets = item_offsets(rows, penalty).withColumnRenamed("item", "movie_id")
    means = used.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    return means.join(offsets, "movie_id").select(
        "movie_id", "n_ratings", "avg_rating", (F.lit(mean) + F.col("offset")).alias("score"))


def run_adjusted_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjusted_movie_scores(read_table(spark, tables_dir, "ratings"))
