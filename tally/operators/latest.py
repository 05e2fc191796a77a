"""Pick one row per key: the latest version of a record, or a deterministic representative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest), all columns kept.

    Rows that tie on ``order`` are told apart by their remaining columns, so the choice always
    repeats (for tables where such rows are identical it does not matter). Planned as one aggregate,
    ``max`` over a struct of the order columns followed by the rest, so repeated rows of a key collapse
    inside each task before the shuffle.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in [*order, *rest]]).select(*df.columns)


def one_movie_per_id(movies: DataFrame) -> DataFrame:
    """One catalog row per ``movie_id``: the greatest ``(title, genres)`` pair in byte order, null lowest."""
    picked = movies.groupBy("movie_id").agg(F.max(F.struct("title", "genres")).alias("_m"))
    return picked.select("movie_id", F.col("_m.title").alias("title"), F.col("_m.genres").alias("genres"))
