"""Top-K and ordering operators.

A global top-K is ``orderBy(...).limit(k)``, which Spark runs as ``TakeOrderedAndProject``: each task
keeps its own K best rows and only those reach the final merge, so no full sort or single-task shuffle
happens. A per-group top-K filters ``row_number() <= k``; Spark then inserts a partial group limit
before the shuffle, which keeps a hot group from flooding one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_k(k: int) -> int:
    """K must be an integer of at least 1."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"K must be an integer >= 1, got {k!r}")
    return k


def _order(score: str, tie_keys: Sequence[str], descending: bool) -> list[Column]:
    first = F.col(score).desc() if descending else F.col(score).asc()
    return [first, *[F.col(t).asc() for t in tie_keys]]


def top_k(df: DataFrame, score: str, k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The min(K, rows) rows with the highest score; ties go to the smaller tie keys, never past K."""
    check_k(k)
    return df.orderBy(*_order(score, tie_keys, True)).limit(k)


def sort_by_score(df: DataFrame, score: str, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Ascending score, best last; ties by ascending tie keys."""
    return df.orderBy(*_order(score, tie_keys, False))


def sort_by_key(df: DataFrame, keys: Sequence[str], sep: str = ",") -> DataFrame:
    """Order by the bytes of the keys joined with ``sep`` (so ``A B,MON`` sorts before ``A,MON``)."""
    return df.orderBy(F.concat_ws(sep, *[F.col(k).cast("string") for k in keys]))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Global top-K with a 1-based ``rank`` column; the window only ever sees the K kept rows."""
    check_k(k)
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Per group, the K first rows by ``order`` with a 1-based ``rank``."""
    check_k(k)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """A 1-based position of every row in one total ``order``, computed without a single-task window.

    Rows are range-partitioned and sorted by ``order`` (the partitioning is pinned with a checkpoint,
    since range bounds come from sampling), numbered within each partition, and shifted by the sizes of
    all earlier partitions. Only one count per partition reaches a single task. ``order`` must be a
    total order (end it with a unique column) for the numbering to repeat.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, "_part")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
