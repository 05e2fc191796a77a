"""Streaming reports: file streams in, keyed result tables out, exactly once across restarts.

Every stream reads a folder (or file) of Parquet rows as a file stream and keeps its progress and
aggregation state in a checkpoint folder. Results go through ``foreachBatch`` into a ``SnapshotTable``
whose version number is derived from the batch id: a batch replayed after a crash rewrites the same
version with the same content, so nothing is lost or counted twice.

Aggregating streams run in update mode: each batch emits only the keys whose running values changed,
and those replace the stored rows (ordered by the batch that produced them).

``StreamRun`` bundles where a stream keeps its state and result; ``run`` processes everything available
and stops, which is how a scheduled job drives a stream. A long-running deployment starts the same
query with a processing-time trigger instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.columns import weekday_label
from tally.operators.ranking import check_k, top_k
from tally.operators.snapshots import SnapshotTable, with_batch
from tally.operators.tokens import tokens


@dataclass
class StreamRun:
    """Locations of one stream: its source, its checkpoint and its result table."""

    spark: SparkSession
    source: str
    checkpoint: str
    target: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None
    state_partitions: int | None = None

    def read(self) -> DataFrame:
        """The source folder as a file stream (only files matching ``pattern`` when given).

        The schema comes from the Parquet footers of the files there now; new files must match it.
        """
        batch_reader = self.spark.read
        reader = self.spark.readStream
        if self.pattern:
            batch_reader = batch_reader.option("pathGlobFilter", self.pattern)
            reader = reader.option("pathGlobFilter", self.pattern)
        schema = batch_reader.parquet(self.source).schema
        reader = reader.schema(schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.source)

    def start(self, df: DataFrame, batch: Callable[[DataFrame, int], None], mode: str, name: str):
        """Start the query; ``state_partitions`` (when set) fixes the state store's partition count.

        The count is taken from ``spark.sql.shuffle.partitions`` when a checkpoint is first used and
        kept for its whole life, so it is set only while the query starts and then restored.
        """
        writer = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(batch)
            .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
            .trigger(availableNow=True)
        )
        if self.state_partitions is None:
            return writer.start()
        key = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(self.state_partitions))
        try:
            return writer.start()
        finally:
            self.spark.conf.set(key, before)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def _replace_by_key(run: StreamRun, keys: list[str]) -> tuple[SnapshotTable, Callable[[DataFrame, int], None]]:
    """A result table whose rows are replaced by the newest batch that emitted their key."""
    table = SnapshotTable(run.spark, run.target, keys, ["_batch"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(with_batch(batch, batch_id), version=batch_id + 1)

    return table, write


def _result(table: SnapshotTable, columns: list[str]) -> DataFrame:
    current = table.read()
    if current is None:
        raise RuntimeError(f"stream result {table.root} has no committed version yet")
    return current.select(*columns)


def _aggregate_stream(run: StreamRun, aggregated: DataFrame, keys: list[str], columns: list[str],
                      name: str) -> DataFrame:
    table, write = _replace_by_key(run, keys)
    _run(run.start(aggregated, write, "update", name))
    return _result(table, columns)


# ---------------------------------------------------------------- running aggregates


def genre_counts_stream(run: StreamRun) -> DataFrame:
    """Genre token counts over catalog rows as they arrive (empty tokens skipped, repeats counted)."""
    movies = run.read()
    counts = movies.select(F.explode(tokens("genres")).alias("genre")).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _aggregate_stream(run, counts, ["genre"], ["genre", "n"], "genre_counts")


def weekday_totals_stream(run: StreamRun) -> DataFrame:
    """Trips and vehicles per (region, weekday) over trip reports as they arrive, no de-duplication."""
    trips = run.read()
    totals = trips.groupBy(F.col("base").alias("region"), weekday_label("trip_date").alias("weekday")).agg(
        F.sum(F.col("trips").cast("bigint")).alias("trips"),
        F.sum(F.col("vehicles").cast("bigint")).alias("vehicles"),
    )
    cols = ["region", "weekday", "trips", "vehicles"]
    return _aggregate_stream(run, totals, ["region", "weekday"], cols, "weekday_totals")


def movie_mean_ratings_stream(run: StreamRun) -> DataFrame:
    """Running count and mean of non-null ratings per movie id; late rows still count."""
    ratings = run.read().where(F.col("rating").isNotNull())
    means = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    return _aggregate_stream(run, means, ["movie_id"], ["movie_id", "n_ratings", "avg_rating"], "movie_means")


def hourly_rating_counts_stream(run: StreamRun) -> DataFrame:
    """Ratings per clock hour of ``rated_at`` with the mean rating; every row counts however late."""
    ratings = run.read()
    hourly = ratings.groupBy(F.window("rated_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "avg_rating")
    cols = ["window_start", "window_end", "n", "avg_rating"]
    return _aggregate_stream(run, hourly, ["window_start"], cols, "hourly_ratings")


def watermarked_rating_counts_stream(run: StreamRun, lateness: str = "1 day") -> DataFrame:
    """Hourly rating counts without ratings that arrive more than ``lateness`` after their hour ends.

    A rating counts if its ``loaded_at`` is before the end of its hour plus ``lateness``, however the rows are cut
    into batches; without a ``loaded_at`` it does not count. The watermark trails the greatest ``rated_at`` seen by
    ``lateness``, so it drops none of those as long as rows come in order of arrival. Each hour is written once,
    when the watermark passes it, and then leaves the state store. Watermarks need a time-zone-aware timestamp, so
    the wall-clock ``rated_at`` is read in the session time zone and windows are turned back into wall-clock times
    on output; with a UTC session (the recommended setting) hours align with the wall clock.
    """
    ratings = run.read().withColumn("event_at", F.col("rated_at").cast("timestamp"))
    closes = F.date_trunc("hour", "event_at") + F.expr("interval 1 hour") + F.expr(f"interval {lateness}")
    ratings = ratings.where(F.col("loaded_at").cast("timestamp") < closes).withWatermark("event_at", lateness)
    hourly = ratings.groupBy(F.window("event_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "n",
        "avg_rating",
    )
    # Append mode emits each closed hour exactly once, so every batch writes only its own rows into a
    # folder named after the batch; a replayed batch overwrites its folder with the same rows.
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run.target}/batch={batch_id:08d}")

    _run(run.start(hourly, write, "append", "watermarked_hourly_ratings"))
    columns = "window_start timestamp_ntz, window_end timestamp_ntz, n bigint, avg_rating double"
    try:
        written = run.spark.read.schema(columns + ", batch bigint").parquet(run.target)
    except AnalysisException:
        # No batch has run yet, so no folder exists.
        return run.spark.createDataFrame([], columns)
    return written.select("window_start", "window_end", "n", "avg_rating")


def top_categories_stream(run: StreamRun, k: int = 5) -> DataFrame:
    """The K best-rated categories, ranked anew after every batch from running sums per category.

    The ranking after each batch is stored under ``top`` in the target folder, one version per batch.
    """
    check_k(k)
    videos = run.read().where(F.col("category").isNotNull())
    running = videos.groupBy("category").agg(F.sum("rating").alias("sum_rating"), F.count(F.lit(1)).alias("n"))
    sums, write_sums = _replace_by_key(run, ["category"])
    ranking = SnapshotTable(run.spark, f"{run.target}/top", ["category"], [])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_sums(batch, batch_id)
        means = _result(sums, ["category", "sum_rating", "n"]).select(
            "category", (F.col("sum_rating") / F.col("n")).alias("avg_rating"))
        ranking.replace(top_k(means, "avg_rating", k, ["category"]), batch_id + 1)

    _run(run.start(running, write, "update", "top_categories"))
    return top_k(_result(ranking, ["category", "avg_rating"]), "avg_rating", k, ["category"])


# ---------------------------------------------------------------- upserts of raw rows


def video_snapshot_upsert_stream(run: StreamRun) -> DataFrame:
    """Merge every arriving batch of crawl rows into a current-listing table keyed by video id."""
    videos = run.read()
    table = SnapshotTable(run.spark, run.target, ["video_id"], ["crawl_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id + 1)

    _run(run.start(videos, write, "append", "video_snapshot"))
    return _result(table, [f.name for f in videos.schema.fields])
