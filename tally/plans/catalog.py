"""Reports over the movie catalog and its ratings.

Catalog ids are text and compare exactly: ``09`` is not ``9``. Where a report needs one catalog row per
id, it keeps the greatest ``(title, genres)`` pair in byte order (null lowest), so the choice repeats.
Ratings are always aggregated per movie id before they meet the catalog, so the large side shrinks to
one row per id before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.columns import round_tenth
from tally.operators.aggregates import count_by, share_of_total
from tally.operators.joins import join_ratings, splittable
from tally.operators.latest import one_movie_per_id
from tally.operators.ranking import check_k, ranked_top_k, top_k, top_k_per_group
from tally.operators.snapshots import SnapshotTable
from tally.operators.tokens import explode_tokens, filter_contains, genre_set, tokens
from tally.sources.tables import read_table, work_dir


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def rating_sums_by_movie(ratings: DataFrame) -> DataFrame:
    """Per movie id: number and sum of non-null ratings. Partial aggregation shrinks a hot id per task."""
    rated = ratings.where(F.col("rating").isNotNull())
    return rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, genre)``: one catalog row per id, each distinct non-empty genre token once."""
    one = one_movie_per_id(movies)
    return one.select("movie_id", "title", F.explode(genre_set("genres")).alias("genre"))


# ---------------------------------------------------------------- genre counts


def genre_counts(movies: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Occurrences of each genre token over every catalog row (repeats included).

    ``keep_empty=False`` skips empty tokens; ``keep_empty=True`` also counts leading and interior empty
    tokens as the genre ``''``. Tokens are exact text: ``Fantasy`` and ``Fantasy `` are two genres.
    """
    exploded = movies.select(F.explode(tokens("genres", "|", keep_empty)).alias("genre"))
    return count_by(exploded, ["genre"])


def genre_counts_keep_empty(movies: DataFrame) -> DataFrame:
    """Genre token counts that keep leading and interior empty tokens as ``''``."""
    return genre_counts(movies, keep_empty=True)


GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS n
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
WHERE genre <> ''
GROUP BY genre
"""

GENRE_COUNTS_KEEP_EMPTY_SQL = """
SELECT genre, count(*) AS n
FROM (SELECT unnest(string_split(regexp_replace(genres, '[|]+$', ''), '|')) AS genre
      FROM movies WHERE regexp_replace(genres, '[|]+$', '') <> '')
GROUP BY genre
"""


def run_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_counts(_movies(spark, tables_dir))


def run_genre_counts_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_counts_keep_empty(_movies(spark, tables_dir))


# ---------------------------------------------------------------- top movies


def scored_movies(movies: DataFrame, ratings: DataFrame, genre: str) -> DataFrame:
    """Catalog movies whose genres contain ``genre``, each with its rounded mean rating (0.0 unrated).

    Only an id with at least one catalog row containing ``genre`` can qualify, and that test is pushed
    into the catalog scan. Ratings are summed up per movie, partly before the shuffle, and only then meet
    the catalog. The genre test itself still runs on the one row kept per id.
    """
    candidates = filter_contains(movies.select("movie_id", "genres"), "genres", genre).select("movie_id").distinct()
    one = filter_contains(one_movie_per_id(movies.join(candidates, "movie_id", "left_semi")), "genres", genre)
    joined = join_ratings(one, rating_sums_by_movie(ratings))
    mean = F.coalesce(F.col("sum_rating") / F.col("n_ratings"), F.lit(0.0))
    return joined.select("movie_id", "title", round_tenth(mean).alias("avg_rating"))


def top_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, genre: str = "Fantasy") -> DataFrame:
    """The K movies with the highest rounded mean rating among those whose genres contain ``genre``.

    Rounding happens before ranking; ties go to the smaller movie id. Unrated movies score 0.0 and can
    make the list. Rows come best first.
    """
    check_k(k)
    return top_k(scored_movies(movies, ratings, genre), "avg_rating", k, ["movie_id"])


TOP_FANTASY_MOVIES_SQL = """
WITH one AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1),
r AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT one.movie_id, one.title, floor(coalesce(r.m, 0.0) * 10 + 0.5) / 10 AS avg_rating
FROM one LEFT JOIN r USING (movie_id)
WHERE contains(one.genres, 'Fantasy')
ORDER BY avg_rating DESC, one.movie_id
LIMIT 10
"""


def run_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir), k=10, genre="Fantasy")


# ---------------------------------------------------------------- per-movie means and joins


def movie_mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every distinct catalog id with its count of non-null ratings and unrounded mean (0.0 unrated)."""
    ids = movies.select("movie_id").distinct()
    joined = join_ratings(ids, rating_sums_by_movie(ratings))
    return joined.select(
        "movie_id",
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce(F.col("sum_rating") / F.col("n_ratings"), F.lit(0.0)).alias("avg_rating"),
    )


MOVIE_MEAN_RATINGS_SQL = """
WITH ids AS (SELECT DISTINCT movie_id FROM movies),
r AS (SELECT movie_id, count(*) AS n, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT ids.movie_id, coalesce(r.n, 0) AS n_ratings, coalesce(r.m, 0.0) AS avg_rating
FROM ids LEFT JOIN r USING (movie_id)
"""


def run_movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_mean_ratings(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def movie_ratings_joined(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One catalog row per id, left-joined to each of its ratings (repeats repeat; orphans drop).

    Written as an inner join plus the unrated movies, not as one left outer join: a hot movie id makes
    one partition of the ratings side huge, and adaptive execution can split a skewed partition on
    either side of an inner join but not on the outer side's partner of a left join. The unrated
    movies come from an anti-join against the distinct rated ids, which is small.
    """
    one = one_movie_per_id(movies)
    r = ratings.select("movie_id", "user_id", "rating", "rated_at")
    cols = ["movie_id", "title", "genres", "user_id", "rating", "rated_at"]
    rated = splittable(one).join(r, "movie_id", "inner").select(*cols)
    unrated = one.join(r.select("movie_id").distinct(), "movie_id", "left_anti").select(
        "movie_id", "title", "genres",
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("timestamp_ntz").alias("rated_at"),
    )
    return rated.unionByName(unrated)


MOVIE_RATINGS_JOINED_SQL = """
WITH one AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)
SELECT one.movie_id, one.title, one.genres, r.user_id, r.rating, r.rated_at
FROM one LEFT JOIN ratings r USING (movie_id)
"""


def run_movie_ratings_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_ratings_joined(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def movie_genre_tokens(movies: DataFrame) -> DataFrame:
    """One row per non-empty genre token of every catalog row, with its 1-based position."""
    df = movies.select("movie_id", "title", "genres")
    return explode_tokens(df, "genres", "|", out="genre", position="position")


MOVIE_GENRE_TOKENS_SQL = """
SELECT movie_id, title, genre, CAST(position AS INTEGER) AS position
FROM (SELECT movie_id, title,
             unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre,
             unnest(range(1, len(list_filter(string_split(genres, '|'), lambda x: x <> '')) + 1)) AS position
      FROM movies WHERE genres IS NOT NULL)
"""


def run_movie_genre_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genre_tokens(_movies(spark, tables_dir))


def genre_filtered_movies(movies: DataFrame, genre: str = "Fantasy") -> DataFrame:
    """Catalog rows whose genres contain ``genre`` as a case-sensitive substring, unchanged."""
    return filter_contains(movies.select("movie_id", "title", "genres"), "genres", genre)


GENRE_FILTERED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies WHERE contains(genres, 'Fantasy')
"""


def run_genre_filtered_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_filtered_movies(_movies(spark, tables_dir), "Fantasy")


# ---------------------------------------------------------------- per-genre reports


def genre_mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: count and mean of the non-null ratings of movies carrying it.

    Ratings are summed per movie first, then spread over the movie's genres, so the ratings table is
    never multiplied by the number of genres.
    """
    genres = movie_genres(movies).select("movie_id", "genre")
    joined = genres.join(rating_sums_by_movie(ratings), "movie_id", "inner")
    return joined.groupBy("genre").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )


ONE_MOVIE_GENRES_SQL = """
one AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1),
mg AS (
  SELECT DISTINCT movie_id, title, genre FROM (
    SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM one WHERE genres IS NOT NULL)
  WHERE genre <> '')
"""

GENRE_MEAN_RATINGS_SQL = (
    "WITH " + ONE_MOVIE_GENRES_SQL + """
SELECT mg.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM mg JOIN ratings r ON r.movie_id = mg.movie_id
WHERE r.rating IS NOT NULL
GROUP BY mg.genre
"""
)


def run_genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_mean_ratings(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 5, min_ratings: int = 20
) -> DataFrame:
    """Per genre, the K movies with the highest unrounded mean among those with >= ``min_ratings``."""
    check_k(k)
    per_movie = rating_sums_by_movie(ratings).where(F.col("n_ratings") >= min_ratings)
    scored = movie_genres(movies).join(per_movie, "movie_id", "inner").select(
        "genre", "movie_id", "title", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
    )
    ranked = top_k_per_group(scored, ["genre"], [F.col("avg_rating").desc(), F.col("movie_id").asc()], k)
    return ranked.select("genre", "rank", "movie_id", "title", "avg_rating", "n_ratings")


TOP_MOVIES_PER_GENRE_SQL = (
    "WITH " + ONE_MOVIE_GENRES_SQL + """,
pm AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
       FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 20),
ranked AS (
  SELECT mg.genre, mg.movie_id, mg.title, pm.avg_rating, pm.n_ratings,
         row_number() OVER (PARTITION BY mg.genre ORDER BY pm.avg_rating DESC, mg.movie_id) AS rank
  FROM mg JOIN pm USING (movie_id))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings
FROM ranked WHERE rank <= 5
"""
)


def run_top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_per_genre(_movies(spark, tables_dir), _ratings(spark, tables_dir), k=5, min_ratings=20)


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """How many movies carry each unordered pair of distinct genres (``genre_a`` < ``genre_b`` in bytes).

    Pairs come from one movie's own genre list, which is short; no rows are paired across movies.
    """
    one = one_movie_per_id(movies)
    g = F.array_sort(genre_set("genres"))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = one.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


GENRE_PAIR_COUNTS_SQL = (
    "WITH " + ONE_MOVIE_GENRES_SQL + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM mg a JOIN mg b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""
)


def run_genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_pair_counts(_movies(spark, tables_dir))


def approx_rating_quantiles_by_genre(movies: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the non-null ratings per genre (a rating counts once per genre).

    ``percentile_approx`` keeps a bounded sketch per genre in every task, so a hot genre costs no more
    memory than a rare one; rank error is about 1 / ``accuracy`` of the genre's rating count.
    """
    genres = movie_genres(movies).select("movie_id", "genre")
    rated = ratings.where(F.col("rating").isNotNull()).select("movie_id", "rating")
    joined = rated.join(splittable(genres), "movie_id", "inner")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    agg = joined.groupBy("genre").agg(q.alias("q"))
    return agg.select("genre", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def run_approx_rating_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_quantiles_by_genre(_movies(spark, tables_dir), _ratings(spark, tables_dir))


# ---------------------------------------------------------------- catalog quality


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows (repeats included) whose movie id matches no catalog id as exact text."""
    ids = movies.select("movie_id").distinct()
    return ratings.join(splittable(ids), "movie_id", "left_anti").select(*ratings.columns)


ORPHAN_RATINGS_SQL = """
SELECT r.* FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""


def run_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_ratings(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalog ids that no ratings row refers to (a null rating still refers)."""
    rated_ids = ratings.select("movie_id").distinct()
    return movies.select("movie_id").distinct().join(rated_ids, "movie_id", "left_anti")


UNRATED_MOVIES_SQL = """
SELECT DISTINCT movie_id FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""


def run_unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unrated_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def conflicting_movie_ids(movies: DataFrame) -> DataFrame:
    """Ids listed with two or more distinct ``(title, genres)`` versions (null equals null)."""
    versions = movies.groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("n").cast("bigint").alias("n_rows")
    )
    return per_id.where(F.col("n_versions") >= 2)


CONFLICTING_MOVIE_IDS_SQL = """
SELECT movie_id, count(*) AS n_versions, sum(n) AS n_rows
FROM (SELECT movie_id, title, genres, count(*) AS n FROM movies GROUP BY ALL)
GROUP BY movie_id HAVING count(*) >= 2
"""


def run_conflicting_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_movie_ids(_movies(spark, tables_dir))


def release_year_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies and ratings per release year, the year being the ``(YYYY)`` that ends the trimmed title."""
    one = one_movie_per_id(movies)
    year = F.regexp_extract("title", r"^\s*.*\(([0-9]{4})\)\s*$", 1)
    dated = one.select("movie_id", F.when(year != "", year.cast("int")).alias("year")).where(
        F.col("year").isNotNull()
    )
    joined = join_ratings(dated, rating_sums_by_movie(ratings))
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )


RELEASE_YEAR_STATS_SQL = """
WITH one AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1),
dated AS (
  SELECT movie_id, CAST(regexp_extract(title, '^\\s*.*\\(([0-9]{4})\\)\\s*$', 1) AS INTEGER) AS year
  FROM one WHERE regexp_matches(title, '^\\s*.*\\(([0-9]{4})\\)\\s*$'))
SELECT d.year, count(DISTINCT d.movie_id) AS n_movies, count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM dated d LEFT JOIN ratings r ON r.movie_id = d.movie_id
GROUP BY d.year
"""


def run_release_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_year_stats(_movies(spark, tables_dir), _ratings(spark, tables_dir))


# ---------------------------------------------------------------- ratings-only reports


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user with a non-null rating: count, mean, min, max and first/last rating time."""
    rated = ratings.where(F.col("rating").isNotNull())
    return rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def run_user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_stats(_ratings(spark, tables_dir))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (movie id, rating value) over non-null ratings; out-of-range values are own buckets."""
    rated = ratings.where(F.col("rating").isNotNull())
    return count_by(rated, ["movie_id", "rating"])


MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
"""


def run_movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_histogram(_ratings(spark, tables_dir))


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (null included as its own value) and their share of all rows."""
    counts = count_by(ratings.select("rating"), ["rating"])
    return counts.select("rating", "n", share_of_total("n", ratings.select("rating")).alias("share"))


RATING_VALUE_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def run_rating_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_value_distribution(_ratings(spark, tables_dir))


def movie_popularity_rank(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The K movie ids with the most ratings rows and their share of all rows (ties: smaller id)."""
    counts = count_by(ratings.select("movie_id"), ["movie_id"])
    ranked = ranked_top_k(counts, [F.col("n").desc(), F.col("movie_id").asc()], k)
    return ranked.select("rank", "movie_id", "n", share_of_total("n", ratings.select("movie_id")).alias("share"))


MOVIE_POPULARITY_RANK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n,
       n / (SELECT count(*) FROM ratings) AS share
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
ORDER BY n DESC, movie_id LIMIT 100
"""


def run_movie_popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_popularity_rank(_ratings(spark, tables_dir), k=100)


def monthly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per calendar month of rating time: rows, rated rows, distinct users and mean rating."""
    month = F.trunc(F.to_date("rated_at"), "month").alias("month")
    return ratings.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


MONTHLY_RATING_STATS_SQL = """
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_rows, count(rating) AS n_rated,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""


def run_monthly_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rating_stats(_ratings(spark, tables_dir))


def late_ratings(ratings: DataFrame, days: int = 1) -> DataFrame:
    """Ratings rows that arrived more than ``days`` after they were made, with the delay in seconds."""
    late = ratings.where(F.col("loaded_at") > F.col("rated_at") + F.make_dt_interval(F.lit(days)))
    delay = F.timestamp_diff("SECOND", F.col("rated_at"), F.col("loaded_at"))
    return late.select("user_id", "movie_id", "rating", "rated_at", "loaded_at", delay.alias("delay_seconds"))


LATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, loaded_at,
       CAST(date_diff('second', rated_at, loaded_at) AS BIGINT) AS delay_seconds
FROM ratings WHERE loaded_at > rated_at + INTERVAL 1 DAY
"""


def run_late_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_ratings(_ratings(spark, tables_dir), days=1)


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct users per movie id, from sketches that count small numbers exactly."""
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
    return ratings.groupBy("movie_id").agg(users.alias("raters"))


def run_approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters(_ratings(spark, tables_dir))


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Users who rated one movie again with another value: the first and the last value and when.

    Per (user_id, movie_id) with at least two distinct non-null ratings; ``n_ratings`` counts every
    row of the pair (repeats included), first and last follow ``rated_at`` (then ``loaded_at``).
    """
    rated = ratings.where(F.col("rating").isNotNull())
    order = F.struct("rated_at", "loaded_at", "rating")
    per_pair = rated.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("rating").alias("n_values"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return per_pair.where(F.col("n_values") >= 2).select(
        "user_id", "movie_id", "n_ratings",
        F.col("_first.rating").alias("first_rating"), F.col("_last.rating").alias("last_rating"),
        F.col("_first.rated_at").alias("first_rated_at"), F.col("_last.rated_at").alias("last_rated_at"),
    )


RATING_REVISIONS_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
p AS (SELECT user_id, movie_id FROM r GROUP BY 1, 2 HAVING count(DISTINCT rating) >= 2),
o AS (SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at, loaded_at, rating) AS up,
             row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS down,
             count(*) OVER (PARTITION BY user_id, movie_id) AS n
      FROM r JOIN p USING (user_id, movie_id))
SELECT a.user_id, a.movie_id, a.n AS n_ratings, a.rating AS first_rating, b.rating AS last_rating,
       a.rated_at AS first_rated_at, b.rated_at AS last_rated_at
FROM o a JOIN o b ON a.user_id = b.user_id AND a.movie_id = b.movie_id AND a.up = 1 AND b.down = 1
"""


def run_rating_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_revisions(_ratings(spark, tables_dir))


# ---------------------------------------------------------------- a clean catalog


def _stripped(text: Column | str) -> Column:
    """Text without white space of any script at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def titled_year(title: Column | str) -> tuple[Column, Column]:
    """A trimmed title without its closing ``(YYYY)``, and that year as a number; null if the title has none."""
    title, closing = _stripped(title), r"(?sU)^(.*?)\s*\(([0-9]{4})\)\z"
    year = F.regexp_extract(title, closing, 2)
    return (F.when(year == "", title).otherwise(F.regexp_extract(title, closing, 1)), F.when(year != "", year).cast("int"))


def clean_movie_catalog(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, year, genres, listings)``, one clean row per movie id.

    Of the listings of an id the greatest ``(title, genres)`` pair counts; ``listings`` says how many distinct ones there
    are. A title's closing ``(YYYY)`` becomes the year. Genres are trimmed and sorted, each there once; those that differ in
    case only are one, spelled as all rows kept spell it most often (of equally frequent spellings, the smaller one).
    """
    kept = movies.select("movie_id", "title", "genres").distinct().groupBy("movie_id").agg(
        F.max(F.struct("title", "genres")).alias("best"), F.count(F.lit(1)).alias("listings")).select(
        "movie_id", "best.*", "listings")
    tags = kept.select("movie_id", F.explode(F.split("genres", "[|]")).alias("tag")).withColumn("tag", _stripped("tag")).where(
        ~F.col("tag").isin("", "(no genres listed)")).withColumn("folded", F.lower("tag"))
    votes = tags.groupBy("folded", "tag").agg(F.count(F.lit(1)).alias("n"))
    spelled = votes.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "tag"))["tag"].alias("genre"))
    genres = tags.join(splittable(spelled), "folded").groupBy("movie_id").agg(
        F.array_sort(F.collect_set("genre")).alias("genres"))
    title, year = titled_year("title")
    return kept.drop("genres").join(genres, "movie_id", "left").select(
        "movie_id", title.alias("title"), year.alias("year"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), "listings")


CLEAN_MOVIE_CATALOG_SQL = r"""
WITH kept AS (SELECT movie_id, title, genres, n AS listings FROM (
  SELECT *, count(*) OVER (PARTITION BY movie_id) AS n,
         row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS place
  FROM (SELECT DISTINCT movie_id, title, genres FROM movies)) WHERE place = 1),
tags AS (SELECT movie_id, tag, lower(tag) AS folded
         FROM (SELECT movie_id, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS tag FROM kept)
         WHERE tag NOT IN ('', '(no genres listed)')),
spelled AS (SELECT folded, tag AS genre FROM (
  SELECT folded, tag, row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, tag) AS place FROM tags GROUP BY 1, 2)
  WHERE place = 1),
lists AS (SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres FROM tags JOIN spelled USING (folded) GROUP BY 1),
named AS (SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, listings FROM kept)
SELECT movie_id, regexp_replace(title, '\s*\([0-9]{4}\)$', '') AS title,
       try_cast(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER) AS year, coalesce(genres, []) AS genres, listings
FROM named LEFT JOIN lists USING (movie_id)
"""


def catalog_table(spark: SparkSession, root: str) -> SnapshotTable:
    """The clean catalog as a table; readers see the earlier one until a new one is complete."""
    return SnapshotTable(spark, root, ["movie_id"], [])


def run_clean_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean catalog of a tables folder as a fresh table and return it."""
    table = catalog_table(spark, work_dir(spark, "movie-catalog"))
    table.replace(clean_movie_catalog(_movies(spark, tables_dir)))
    return table.read()
