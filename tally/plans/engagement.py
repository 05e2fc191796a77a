"""How users come back, and what most of them watch, over calendar time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.latest import one_movie_per_id
from tally.operators.ranking import top_k_per_group
from tally.sources.tables import read_table


def user_retention(ratings: DataFrame) -> DataFrame:
    """``(cohort, months_since, users, active, share)``: who still rates, by the month in which they began.

    A cohort are the users whose first rating was made in a month. It has a row for its own month and every later one up
    to the last month of the table; ``active`` counts its users with any row in that month, also one without a value.
    """
    month = F.trunc(F.to_date("rated_at"), "month")
    users = ratings.groupBy("user_id").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active")).checkpoint()
    last = active.agg(F.max("month")).first()[0]
    # In its own month all of a cohort is active, so that row holds its size.
    sizes = active.where(F.col("month") == F.col("cohort")).select("cohort", F.col("active").alias("users"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", F.lit(last).cast("date"), F.expr("interval 1 month"))))
    count = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "users", count.alias("active"),
        (count / F.col("users")).alias("share"))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM c GROUP BY 1),
grid AS (SELECT cohort, users, CAST(unnest(generate_series(
           CAST(cohort AS TIMESTAMP), (SELECT max(month) FROM a)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since, g.users,
       count(a.user_id) AS active, count(a.user_id) / g.users AS share
FROM grid g LEFT JOIN (a JOIN c USING (user_id)) a ON a.cohort = g.cohort AND a.month = g.month
GROUP BY g.cohort, g.month, g.users
"""


def run_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(read_table(spark, tables_dir, "ratings"))


def weekly_movie_chart(movies: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """``(week, rank, movie_id, title, raters, previous_rank, best_rank, weeks_on_chart)``: the K catalog movies that most
    users rated in each week, Monday to Sunday.

    ``previous_rank`` is the place in the calendar week before, null if the movie was not on that chart. ``best_rank`` and
    ``weeks_on_chart`` look at all charts up to the week, so later ratings change no earlier row. Ties go to the smaller id.
    """
    week = F.trunc(F.to_date("rated_at"), "week").alias("week")
    raters = ratings.where(F.col("rating").isNotNull()).groupBy(week, "movie_id").agg(
        F.count_distinct("user_id").alias("raters"))
    listed = one_movie_per_id(movies).select("movie_id", "title")
    charts = top_k_per_group(raters.join(listed, "movie_id"), ["week"], [F.desc("raters"), F.asc("movie_id")], k)
    so_far = Window.partitionBy("movie_id").orderBy("week")
    last_week = F.lag("week").over(so_far) == F.date_sub("week", 7)
    return charts.select(
        "week", "rank", "movie_id", "title", "raters", F.when(last_week, F.lag("rank").over(so_far)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"))


WEEKLY_MOVIE_CHART_SQL = """
WITH m AS (SELECT movie_id, title FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS n FROM movies)
  WHERE n = 1),
r AS (SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week, movie_id, title, count(DISTINCT user_id) AS raters
      FROM ratings JOIN m USING (movie_id) WHERE rating IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY raters DESC, movie_id) AS INTEGER) AS rank FROM r) WHERE rank <= 20)
SELECT c.week, c.rank, c.movie_id, c.title, c.raters, p.rank AS previous_rank,
       (SELECT min(e.rank) FROM c e WHERE e.movie_id = c.movie_id AND e.week <= c.week) AS best_rank,
       (SELECT count(*) FROM c e WHERE e.movie_id = c.movie_id AND e.week <= c.week) AS weeks_on_chart
FROM c LEFT JOIN c p ON p.movie_id = c.movie_id AND p.week = c.week - 7
"""


def run_weekly_movie_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_movie_chart(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "ratings"))
