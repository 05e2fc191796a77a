"""What was known at a point in time: features for training that use no later knowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.aggregates import busy_keys
from tally.plans.snapshots import RATING_COLUMNS
from tally.sources.tables import read_table


def known_before(
    ratings: DataFrame, key: str, count: str, mean: str, many: int = 100_000, listed: DataFrame | None = None,
) -> DataFrame:
    """Add the number and mean of the other ratings with the same ``key`` that had arrived when each was made.

    Arrivals and questions ("what had arrived by now?") are put on one time line per key and summed up along it. Each
    rating is shuffled once, as a whole, and becomes a question and an arrival only where its time line is. The line of a
    key with more than ``many`` ratings is cut into hours, and each hour starts from the sums of those before it, so such
    a key is spread over as many tasks as it has hours.

    ``ratings`` holds no row twice. ``listed`` has the same ratings, maybe with repeats; give it where it costs less to read.
    """
    listed = ratings if listed is None else listed
    others = [c for c in ratings.columns if c != key]
    busy = busy_keys(listed, key, many)

    def placed(rows: DataFrame) -> DataFrame:
        """Each rating in the hour it was made in (``asks``) and in the one it arrived in (``n`` is 1), often the same."""
        hour = lambda at: F.when(F.col("count").isNotNull(), F.date_trunc("hour", at))
        place = lambda at, asks, n: F.struct(hour(at).alias("hour"), F.lit(asks).alias("asks"), n.cast("long").alias("n"))
        arrives = F.col("loaded_at").isNotNull()
        apart = F.array(place("rated_at", True, F.lit(0)), place("loaded_at", False, arrives))
        places = F.when(hour("rated_at").eqNullSafe(hour("loaded_at")), F.array(place("rated_at", True, arrives))).otherwise(apart)
        return rows.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("busy")), "left").select(
            F.col(key).alias("key"), *(c for c in rows.columns if c != key), "count", F.inline(places))

    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    past = placed(listed).where(F.col("count").isNotNull()).distinct().groupBy("key", "hour").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") > 0, F.col("rating"))).alias("rating")).select(
        "key", "hour", F.sum("n").over(earlier).alias("n"), F.sum("rating").over(earlier).alias("rating"))
    lines = placed(ratings).drop("count").unionByName(past, allowMissingColumns=True).repartition("key", "hour")

    row = F.struct(*others)
    question = F.struct(F.col("rated_at").alias("at"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("rating"),
                        F.when(F.col("asks"), row).alias("asked"))
    arrival = F.struct(F.col("loaded_at").alias("at"), "n", "rating", F.when(F.lit(False), row).alias("asked"))
    line = lines.select("key", "hour", F.inline(F.array(question, arrival))).where("n > 0 or asked is not null")
    # The sums of earlier hours have no time and come first. At equal times questions do: what arrives at that very
    # moment is not known yet.
    so_far = Window.partitionBy("key", "hour").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, -1)
    summed = line.select("key", "asked", F.sum("n").over(so_far).alias("n"), F.sum("rating").over(so_far).alias("total")).where(
        F.col("asked").isNotNull())
    # A row that is stamped as loaded before it was made must not count for itself.
    itself = F.col("asked.loaded_at") < F.col("asked.rated_at")
    without = lambda known, own: F.coalesce(F.col(known), F.lit(0)) - F.when(itself, own).otherwise(F.lit(0))
    known = summed.select(F.col("key").alias(key), "asked.*", without("n", F.lit(1)).alias(count),
                          without("total", F.col("asked.rating")).alias("total"))
    return known.select(*ratings.columns, count, F.when(F.col(count) > 0, F.col("total") / F.col(count)).alias(mean))


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Every distinct rating with the count and mean of earlier ratings of its movie, and of those by its user.

    Earlier are those whose ``loaded_at`` lies before the rating's ``rated_at``, so a rating that arrives later changes
    no feature of one made before. Rows without a rating are left out; counts are 0 and means null where nothing was
    known. Values out of range count like any other.
    """
    listed = ratings.select(*RATING_COLUMNS).where(F.col("rating").isNotNull())
    by_movie = known_before(listed.distinct(), "movie_id", "movie_ratings", "movie_avg", listed=listed)
    return known_before(by_movie, "user_id", "user_ratings", "user_avg", listed=listed)


RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT *, row_number() OVER () AS id FROM r),
m AS (SELECT a.id, count(b.id) AS movie_ratings, avg(b.rating) AS movie_avg
      FROM n a LEFT JOIN n b ON a.movie_id = b.movie_id AND b.loaded_at < a.rated_at AND a.id <> b.id GROUP BY a.id),
u AS (SELECT a.id, count(b.id) AS user_ratings, avg(b.rating) AS user_avg
      FROM n a LEFT JOIN n b ON a.user_id = b.user_id AND b.loaded_at < a.rated_at AND a.id <> b.id GROUP BY a.id)
SELECT user_id, movie_id, rating, rated_at, loaded_at, movie_ratings, movie_avg, user_ratings, user_avg
FROM n JOIN m USING (id) JOIN u USING (id)
"""


def run_rating_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_history_features(read_table(spark, tables_dir, "ratings"))
