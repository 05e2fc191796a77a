"""Films behind the catalog's ids: which ids mean the same film, and scores that treat users alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.graph import connected_components
from tally.plans.catalog import rating_sums_by_movie, titled_year
from tally.sources.tables import read_table, work_dir


def same_films(movies: DataFrame) -> DataFrame:
    """``(movie_id, film_id)`` for every catalog id; ``film_id`` is the smallest id of the same film.

    Ids are one film if they are listed with the same name and year, or are tied by further ids. Case and the width of white
    space in a name do not matter. A title without a closing ``(YYYY)``, or with nothing before it, ties no ids.
    """
    name, year = titled_year("title")
    listings = movies.select("movie_id", F.lower(F.regexp_replace(name, r"(?U)\s+", " ")).alias("name"), year.alias("year")).where(
        (F.col("name") != "") & F.col("year").isNotNull()).distinct()
    groups = listings.groupBy("name", "year").agg(F.min("movie_id").alias("src"), F.count_distinct("movie_id").alias("ids"))
    links = listings.join(groups.where("ids > 1"), ["name", "year"]).select("src", F.col("movie_id").alias("dst"))
    ids = movies.select(F.col("movie_id").alias("id")).distinct()
    return connected_components(ids, links).select(F.col("id").alias("movie_id"), F.col("component").alias("film_id"))


def merge_duplicate_movies(movies: DataFrame, ratings: DataFrame, mapping_path: str) -> DataFrame:
    """``(movie_id, movie_ids, n_ratings, avg_rating)``: each film once, with all its ids and their ratings together.

    A new Parquet table at ``mapping_path`` gives, for every id of a film with several, the one that is kept. The mean is
    0.0 for films without ratings.
    """
    films = same_films(movies).checkpoint()
    scored = films.join(rating_sums_by_movie(ratings), "movie_id", "left").groupBy("film_id").agg(
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids"), F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
        F.sum("sum_rating").alias("total"))
    several = films.withColumn("ids", F.count(F.lit(1)).over(Window.partitionBy("film_id"))).where("ids > 1")
    several.select("movie_id", F.col("film_id").alias("kept_id")).write.parquet(mapping_path)
    return scored.select(F.col("film_id").alias("movie_id"), "movie_ids", "n_ratings",
                         F.coalesce(F.col("total") / F.col("n_ratings"), F.lit(0.0)).alias("avg_rating"))


def run_merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_movies(
        read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "ratings"), work_dir(spark, "kept-movie-ids"))
