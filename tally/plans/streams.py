"""The streaming reports over a folder of tables: each reads its table, a file or a folder of files, as a stream.

Checkpoint and result live in a fresh folder of the shared working area per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.sources.tables import work_dir
from tally.streaming import streams


# Final results stated in SQL over the whole table (the stream's result once every row is processed).
MOVIE_MEAN_RATINGS_STREAM_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY 1
"""

HOURLY_RATING_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, rated_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n, avg(rating) AS avg_rating
FROM ratings GROUP BY 1, 2
"""


def _source_files(spark: SparkSession, folder: str, pattern: str) -> tuple[bool, int]:
    """Whether ``pattern`` names folders of files rather than files, and how many bytes they hold."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    size = sum(fs.getContentSummary(status.getPath()).getLength() for status in found)
    return any(status.isDirectory() for status in found), size


def _stream_run(spark: SparkSession, tables_dir: str, table: str, name: str,
                bytes_per_state_partition: int = 32 << 20) -> streams.StreamRun:
    """A stream over one table, a file or a folder of files, with a fresh checkpoint and result folder.

    The state store's partition count is fixed when a checkpoint starts; it is sized from the
    source's bytes (at most the session's shuffle partitions) so a small table does not pay for a
    cluster-sized state store in every micro-batch.
    """
    root = work_dir(spark, name)
    pattern = f"{table}.parquet"
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_folder, size = _source_files(spark, tables_dir, pattern)
    state = max(1, min(most, -(-size // bytes_per_state_partition)))
    # A file stream starts from a folder: the table's own, or the one its file lies in.
    source, pattern = (f"{tables_dir.rstrip('/')}/{pattern}", None) if is_folder else (tables_dir, pattern)
    return streams.StreamRun(spark, source, root + "/checkpoint", root + "/result", pattern=pattern,
                             state_partitions=state)


def run_genre_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts kept current over the catalog table read as a stream."""
    return streams.genre_counts_stream(_stream_run(spark, tables_dir, "movies", "genre-counts-stream"))


def run_weekday_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and vehicles per base and weekday kept current over the trip reports read as a stream."""
    return streams.weekday_totals_stream(_stream_run(spark, tables_dir, "trips", "weekday-totals-stream"))


def run_movie_mean_ratings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and mean rating per movie id over the ratings read as a stream."""
    return streams.movie_mean_ratings_stream(_stream_run(spark, tables_dir, "ratings", "movie-means-stream"))


def run_hourly_rating_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per clock hour of rating time over the ratings read as a stream, late rows included."""
    return streams.hourly_rating_counts_stream(_stream_run(spark, tables_dir, "ratings", "hourly-stream"))


def run_watermarked_rating_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rating counts that close an hour one day of event time after it ends."""
    run = _stream_run(spark, tables_dir, "ratings", "watermarked-stream")
    return streams.watermarked_rating_counts_stream(run, lateness="1 day")


def run_video_snapshot_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current-listing table of videos merged batch by batch from the listings read as a stream."""
    return streams.video_snapshot_upsert_stream(_stream_run(spark, tables_dir, "videos", "video-upsert-stream"))


def run_top_categories_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-rated video categories, recomputed after every batch of listings."""
    return streams.top_categories_stream(_stream_run(spark, tables_dir, "videos", "top-categories-stream"), k=5)
