"""Streams over a table split into several files: results equal the batch report, also across a
stop and restart, and a replayed batch leaves the result table unchanged."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tally.operators.snapshots import SnapshotTable, with_batch
from tally.plans import videos
from tally.plans import streams as plans
from tally.streaming import streams

from .conftest import rows_of, tables_dir


def split_table(spark, table, folder, parts, order):
    """Write a table as ``parts`` files in arrival order, each file holding one range of ``order``."""
    df = spark.read.parquet(os.path.join(tables_dir("sf0.01"), f"{table}.parquet"))
    ranged = df.repartitionByRange(parts, order).sortWithinPartitions(order)
    ranged.write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return df, files


def stage(folder, files, dest):
    os.makedirs(dest, exist_ok=True)
    for name in files:
        os.link(os.path.join(folder, name), os.path.join(dest, name))


@pytest.mark.parametrize("batches", [1, 5])
def test_late_ratings_are_dropped_however_rows_are_batched(spark, scratch, batches):
    ratings = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "ratings.parquet"))
    source = os.path.join(scratch, "source")
    cuts = [None, *(f"2020-{month:02d}-11" for month in (3, 6, 9, 12)), None] if batches > 1 else [None, None]
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = ratings.where(F.col("loaded_at") >= lo) if lo else ratings
        part = part.where(F.col("loaded_at") < hi) if hi else part
        part.coalesce(1).write.parquet(os.path.join(source, f"batch={i}"))
    run = streams.StreamRun(spark, source, os.path.join(scratch, "ckpt"), os.path.join(scratch, "result"),
                            max_files_per_trigger=1, state_partitions=2)
    got = {str(r.window_start): r.n for r in streams.watermarked_rating_counts_stream(run, "1 day").collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM '{tables_dir('sf0.01')}/ratings.parquet'")
    want = dict(con.execute("""
        SELECT strftime(date_trunc('hour', rated_at), '%Y-%m-%d %H:%M:%S') AS h, count(*) FROM ratings
        WHERE loaded_at < date_trunc('hour', rated_at) + INTERVAL 25 HOUR GROUP BY date_trunc('hour', rated_at)
        HAVING date_trunc('hour', rated_at) + INTERVAL 25 HOUR <= (
            SELECT max(rated_at) FROM ratings WHERE loaded_at < date_trunc('hour', rated_at) + INTERVAL 25 HOUR)
        """).fetchall())
    assert got == want
    assert sum(want.values()) < ratings.count()


def test_top_categories_are_stored_after_each_batch(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, rows in enumerate([[("Music", 4.0), ("Film", 3.0)], [("Film", 5.0), ("Pets", 4.5), ("Music", 1.0)]]):
        spark.createDataFrame(rows, "category string, rating double").coalesce(1).write.parquet(f"{source}/batch={i}")
    run = streams.StreamRun(spark, source, os.path.join(scratch, "ckpt"), os.path.join(scratch, "result"),
                            max_files_per_trigger=1)
    assert [tuple(r) for r in streams.top_categories_stream(run, 2).collect()] == [("Pets", 4.5), ("Film", 4.0)]
    stored = SnapshotTable(spark, f"{run.target}/top", ["category"], [])
    assert rows_of(spark.read.parquet(stored.path_of(1)).collect()) == [("Film", 3.0), ("Music", 4.0)]
    assert rows_of(spark.read.parquet(stored.path_of(2)).collect()) == [("Film", 4.0), ("Pets", 4.5)]


def test_replayed_batch_leaves_table_unchanged(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"), ["k"], ["_batch"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("a", 5)], "k string, n long")
    table.merge(with_batch(first, 0), version=1)
    table.merge(with_batch(second, 1), version=2)
    before = rows_of(table.read().collect())
    table.merge(with_batch(second, 1), version=2)
    assert rows_of(table.read().collect()) == before == [("a", 5, 1), ("b", 2, 0)]


def test_small_merges_write_only_their_own_rows(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"), ["k"], ["n"], most_changes=3)
    table.merge(spark.range(10_000).selectExpr("id AS k", "id % 7 AS n"))
    want = {k: k % 7 for k in range(10_000)}
    for n in range(2, 8):
        table.merge(spark.createDataFrame([(n, 50), (n, 40), (9, 3), (-n, n)], "k long, n long"), version=n)
        want |= {n: 50, -n: n, 9: 3}
        assert {r.k: r.n for r in table.read().collect()} == want
        assert spark.read.parquet(table.changes_path(n)).count() == 3
    whole = [n for n in range(1, 8) if os.path.exists(table.path_of(n))]
    assert whole == [1, 5]  # one whole version after more than three merges
    table.merge(spark.createDataFrame([(7, 50), (7, 40), (9, 3), (-7, 7)], "k long, n long"), version=7)  # a replay
    assert {r.k: r.n for r in table.read().collect()} == want
    assert table.read(before=2).count() == 10_000


TABLE_STREAMS = [
    ("movies", plans.run_genre_counts_stream),
    ("ratings", plans.run_hourly_rating_counts_stream),
    ("videos", plans.run_top_categories_stream),
    ("ratings", plans.run_movie_mean_ratings_stream),
    ("videos", plans.run_video_snapshot_upsert_stream),
    ("ratings", plans.run_watermarked_rating_counts_stream),
    ("trips", plans.run_weekday_totals_stream),
]


@pytest.mark.parametrize("table, stream", TABLE_STREAMS, ids=[s[1].__name__ for s in TABLE_STREAMS])
def test_table_may_be_a_folder_of_files(spark, scratch, table, stream):
    rows = spark.read.parquet(os.path.join(tables_dir("sf0.01"), f"{table}.parquet"))
    rows.repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    got, want = stream(spark, scratch), stream(spark, tables_dir("sf0.01"))
    assert rows_of(got.collect()) == rows_of(want.collect()) != []
