"""Reports over video listings from a site crawl.

A video can be crawled again later with higher counts; reports that work "at latest crawls" keep one
row per ``video_id``: the one with the greatest ``crawl_date`` (rows equal in both are identical).
Categories are grouped exactly as written: case, spacing and trailing tabs all make distinct groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.joins import splittable
from tally.operators.latest import latest_per_key
from tally.operators.ranking import check_k, top_k, top_k_per_group
from tally.sources.tables import read_table

VIDEO_COLUMNS = ["video_id", "uploader", "age", "category", "length", "views", "rating", "ratings",
                 "comments", "related_ids", "crawl_date"]


def _videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "videos")


def latest_videos(videos: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per video id: its latest crawl, with ``columns`` (default: all) unchanged.

    Naming only the columns a report needs keeps the rest (notably the related-id lists) out of the
    aggregation and its shuffle.
    """
    cols = VIDEO_COLUMNS if columns is None else ["video_id", *[c for c in columns if c not in ("video_id", "crawl_date")], "crawl_date"]
    return latest_per_key(videos.select(*cols), ["video_id"], ["crawl_date"])


_LATEST_VIDEOS_SQL = """
SELECT DISTINCT * FROM (
  SELECT *, max(crawl_date) OVER (PARTITION BY video_id) AS last_crawl FROM videos)
WHERE crawl_date = last_crawl
"""

LATEST_VIDEO_SNAPSHOT_SQL = """
SELECT video_id, uploader, age, category, length, views, rating, ratings, comments, related_ids, crawl_date
FROM (""" + _LATEST_VIDEOS_SQL + ")"

_LATEST_CTE = "latest AS (" + LATEST_VIDEO_SNAPSHOT_SQL + ")"


# ---------------------------------------------------------------- category ratings (all rows)


def category_mean_ratings(videos: DataFrame) -> DataFrame:
    """Per non-null category: rows and mean rating over every row (zeros, re-crawls, repeats)."""
    named = videos.where(F.col("category").isNotNull())
    return named.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


CATEGORY_MEAN_RATINGS_SQL = """
SELECT category, count(*) AS n, avg(rating) AS avg_rating FROM videos WHERE category IS NOT NULL GROUP BY 1
"""


def run_category_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_mean_ratings(_videos(spark, tables_dir))


def top_categories(videos: DataFrame, k: int = 5) -> DataFrame:
    """The K categories with the highest unrounded mean rating; ties by category. Best first."""
    check_k(k)
    means = category_mean_ratings(videos).select("category", "avg_rating")
    return top_k(means, "avg_rating", k, ["category"])


TOP_CATEGORIES_SQL = """
SELECT category, avg(rating) AS avg_rating FROM videos WHERE category IS NOT NULL
GROUP BY 1 ORDER BY avg_rating DESC, category LIMIT 5
"""


def run_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories(_videos(spark, tables_dir), k=5)


def approx_distinct_uploaders(videos: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct uploaders per non-null category over all rows (HyperLogLog++)."""
    named = videos.where(F.col("category").isNotNull())
    return named.groupBy("category").agg(F.approx_count_distinct("uploader", rsd).alias("uploaders"))


def run_approx_distinct_uploaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_uploaders(_videos(spark, tables_dir))


# ---------------------------------------------------------------- latest crawl reports


def category_view_totals(videos: DataFrame) -> DataFrame:
    """Per non-null category at latest crawls: videos, 64-bit view total and mean known length."""
    latest = latest_videos(videos, ["category", "views", "length"]).where(F.col("category").isNotNull())
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").cast("bigint").alias("views"),
        F.avg("length").alias("avg_length"),
    )


CATEGORY_VIEW_TOTALS_SQL = f"""
WITH {_LATEST_CTE}
SELECT category, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS views, avg(length) AS avg_length
FROM latest WHERE category IS NOT NULL GROUP BY 1
"""


def run_category_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_view_totals(_videos(spark, tables_dir))


def top_videos_per_category(videos: DataFrame, k: int = 10) -> DataFrame:
    """Per non-null category, the K most viewed videos at their latest crawl (ties: smaller id)."""
    latest = latest_videos(videos, ["category", "uploader", "views"]).where(F.col("category").isNotNull())
    ranked = top_k_per_group(
        latest.select("category", "video_id", "uploader", "views"),
        ["category"],
        [F.col("views").desc(), F.col("video_id").asc()],
        k,
    )
    return ranked.select("category", "rank", "video_id", "uploader", "views")


TOP_VIDEOS_PER_CATEGORY_SQL = f"""
WITH {_LATEST_CTE}
SELECT category, CAST(rank AS INTEGER) AS rank, video_id, uploader, views FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id) AS rank
  FROM latest WHERE category IS NOT NULL)
WHERE rank <= 10
"""


def run_top_videos_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_videos_per_category(_videos(spark, tables_dir), k=10)


def uploader_stats(videos: DataFrame) -> DataFrame:
    """Per uploader at latest crawls: videos, views, mean rating of rated videos, distinct categories."""
    latest = latest_videos(videos, ["uploader", "views", "rating", "ratings", "category"])
    return latest.groupBy("uploader").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").cast("bigint").alias("views"),
        F.avg(F.when(F.col("ratings") > 0, F.col("rating"))).alias("avg_rating"),
        F.count_distinct("category").alias("n_categories"),
    )


UPLOADER_STATS_SQL = f"""
WITH {_LATEST_CTE}
SELECT uploader, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS views,
       avg(rating) FILTER (WHERE ratings > 0) AS avg_rating, count(DISTINCT category) AS n_categories
FROM latest GROUP BY 1
"""


def run_uploader_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploader_stats(_videos(spark, tables_dir))


def weighted_category_ratings(videos: DataFrame) -> DataFrame:
    """Per non-null category at latest crawls: total ratings and the ratings-weighted mean rating."""
    latest = latest_videos(videos, ["category", "rating", "ratings"]).where(F.col("category").isNotNull())
    agg = latest.groupBy("category").agg(
        F.sum(F.col("ratings").cast("bigint")).alias("total_ratings"),
        F.sum(F.col("rating") * F.col("ratings")).alias("_w"),
    )
    weighted = F.when(F.col("total_ratings") != 0, F.col("_w") / F.col("total_ratings"))
    return agg.select("category", "total_ratings", weighted.alias("weighted_rating"))


WEIGHTED_CATEGORY_RATINGS_SQL = f"""
WITH {_LATEST_CTE}
SELECT category, CAST(sum(ratings) AS BIGINT) AS total_ratings,
       sum(rating * ratings) / nullif(sum(ratings), 0) AS weighted_rating
FROM latest WHERE category IS NOT NULL GROUP BY 1
"""


def run_weighted_category_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_category_ratings(_videos(spark, tables_dir))


def approx_view_median_by_category(videos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per non-null category at latest crawls: exact video count, approximate median and p90 of views."""
    latest = latest_videos(videos, ["category", "views"]).where(F.col("category").isNotNull())
    agg = latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.percentile_approx("views", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("category", "n_videos", F.col("q")[0].alias("median_views"), F.col("q")[1].alias("p90_views"))


def run_approx_view_median_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_view_median_by_category(_videos(spark, tables_dir))


def video_view_growth(videos: DataFrame) -> DataFrame:
    """Videos crawled on two or more dates: views at the first and last crawl and growth per day."""
    agg = videos.groupBy("video_id").agg(
        F.min("crawl_date").alias("first_crawl"),
        F.max("crawl_date").alias("last_crawl"),
        F.min_by("views", "crawl_date").alias("first_views"),
        F.max_by("views", "crawl_date").alias("last_views"),
    )
    grown = agg.where(F.col("first_crawl") != F.col("last_crawl"))
    gained = (F.col("last_views") - F.col("first_views")).alias("views_gained")
    per_day = (F.col("views_gained") / F.datediff("last_crawl", "first_crawl")).alias("views_per_day")
    return grown.select("video_id", "first_crawl", "last_crawl", "first_views", "last_views", gained).select(
        "*", per_day
    )


VIDEO_VIEW_GROWTH_SQL = """
SELECT video_id, first_crawl, last_crawl, first_views, last_views, last_views - first_views AS views_gained,
       (last_views - first_views) / date_diff('day', first_crawl, last_crawl) AS views_per_day
FROM (SELECT video_id, min(crawl_date) AS first_crawl, max(crawl_date) AS last_crawl,
             arg_min(views, crawl_date) AS first_views, arg_max(views, crawl_date) AS last_views
      FROM videos GROUP BY video_id)
WHERE first_crawl <> last_crawl
"""


def run_video_view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_view_growth(_videos(spark, tables_dir))


# ---------------------------------------------------------------- related-video links


def related_video_edges(videos: DataFrame) -> DataFrame:
    """Distinct (video_id, related_id) links of the latest crawls; ``crawled`` marks known targets.

    A target is crawled when it equals any ``video_id`` of any crawl.
    """
    return _marked_crawled(_related_links(videos), videos).select("video_id", "related_id", "crawled")


def _related_links(videos: DataFrame) -> DataFrame:
    latest = latest_videos(videos, ["related_ids"]).select("video_id", "related_ids")
    return latest.select("video_id", F.explode("related_ids").alias("related_id")).where(
        F.col("related_id").isNotNull()
    ).distinct()


def _marked_crawled(targets: DataFrame, videos: DataFrame) -> DataFrame:
    known = videos.select(F.col("video_id").alias("related_id")).distinct().withColumn("crawled", F.lit(True))
    joined = targets.join(splittable(known), "related_id", "left")
    return joined.withColumn("crawled", F.coalesce("crawled", F.lit(False)))


RELATED_VIDEO_EDGES_SQL = f"""
WITH {_LATEST_CTE},
links AS (SELECT DISTINCT video_id, unnest(related_ids) AS related_id FROM latest)
SELECT video_id, related_id, related_id IN (SELECT video_id FROM videos) AS crawled
FROM links WHERE related_id IS NOT NULL
"""


def run_related_video_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_video_edges(_videos(spark, tables_dir))


def related_in_degree(videos: DataFrame) -> DataFrame:
    """Per listed target: how many distinct videos list it, and whether it was crawled."""
    counts = _related_links(videos).groupBy("related_id").agg(F.count(F.lit(1)).alias("in_degree"))
    return _marked_crawled(counts, videos).select(F.col("related_id").alias("video_id"), "in_degree", "crawled")


RELATED_IN_DEGREE_SQL = f"""
WITH {_LATEST_CTE},
links AS (SELECT DISTINCT video_id, unnest(related_ids) AS related_id FROM latest)
SELECT related_id AS video_id, count(*) AS in_degree, related_id IN (SELECT video_id FROM videos) AS crawled
FROM links WHERE related_id IS NOT NULL GROUP BY related_id
"""


def run_related_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_in_degree(_videos(spark, tables_dir))


def category_views_over_time(videos: DataFrame) -> DataFrame:
    """``(category, month, n_videos, views, new_videos)``: videos and their views per category at the end of each month.

    A video counts with its latest crawl up to then, so it stays when it is not crawled again and moves when its category
    changes. ``new_videos`` are those first crawled in the month. Months have no gaps up to that of the last crawl; a
    category has no row while it has no video, and videos without a category have none.

    Each crawl adds its counts in its month, and takes back those of the crawl before, so a video's history costs as many
    rows as it has crawled months, not one per month of the calendar.
    """
    last = videos.agg(F.trunc(F.max("crawl_date"), "month")).first()[0]
    crawls = videos.groupBy("video_id", F.trunc("crawl_date", "month").alias("month")).agg(
        F.max(F.struct("crawl_date", "category", "views")).alias("seen"))
    before = F.lag("seen").over(Window.partitionBy("video_id").orderBy("month"))
    event = lambda seen, sign, new: F.struct(
        seen["category"].alias("category"), F.lit(sign).alias("n_videos"), (sign * seen["views"]).alias("views"), new.alias("new"))
    changes = crawls.withColumn("before", before).select("month", F.explode(F.array(
        event(F.col("seen"), 1, F.col("before").isNull().cast("int")), event(F.col("before"), -1, F.lit(0)))).alias("e")).select(
        "month", "e.*").where(F.col("category").isNotNull()).groupBy("category", "month").agg(
        F.sum("n_videos").alias("n_videos"), F.sum("views").alias("views"), F.sum("new").alias("new_videos"))
    grid = changes.groupBy("category").agg(F.min("month").alias("first")).select(
        "category", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("category").orderBy("month")
    return grid.join(changes, ["category", "month"], "left").select(
        "category", "month", F.sum("n_videos").over(so_far).alias("n_videos"), F.sum("views").over(so_far).alias("views"),
        F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos")).where(F.col("n_videos") > 0)


CATEGORY_VIEWS_OVER_TIME_SQL = """
WITH v AS (SELECT DISTINCT video_id, crawl_date, category, views FROM videos),
months AS (SELECT CAST(unnest(generate_series(
             date_trunc('month', min(crawl_date)), date_trunc('month', max(crawl_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM v),
seen AS (SELECT month, video_id, category, views, min(crawl_date) OVER (PARTITION BY month, video_id) AS first_crawl,
                row_number() OVER (PARTITION BY month, video_id ORDER BY crawl_date DESC) AS place
         FROM months JOIN v ON crawl_date < month + INTERVAL 1 MONTH)
SELECT category, month, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS views,
       count(*) FILTER (WHERE first_crawl >= month) AS new_videos
FROM seen WHERE place = 1 AND category IS NOT NULL GROUP BY category, month
"""


def run_category_views_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_views_over_time(_videos(spark, tables_dir))
