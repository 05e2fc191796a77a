"""The movie-to-ratings join, and help for joins on hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_ratings(movies: DataFrame, ratings: DataFrame, on: str = "movie_id") -> DataFrame:
    """Left outer equi-join on the text id: unrated movies stay with null rating columns, orphan ratings
    (ids that match no movie, such as ``09`` against ``9``) drop out.

    No hint is given; adaptive execution broadcasts whichever side turns out small and splits skewed
    partitions of a sort-merge join.
    """
    return movies.join(ratings, on=on, how="left")


def splittable(aggregated: DataFrame) -> DataFrame:
    """The rows of a table that was aggregated by the key it will be joined on, dealt out once more.

    Spark joins such a table in place, without a new shuffle, and then cannot split a hot key of the other
    side. After one more (small) exchange both sides of the join are plain shuffles, so adaptive execution
    may split the hot partition.
    """
    n = int(aggregated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return aggregated.repartition(n)
