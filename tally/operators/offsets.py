"""Offsets of users and items that together explain the values users gave to items, as iterated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def item_offsets(rows: DataFrame, penalty: float, precision: float = 1e-9, max_steps: int = 500) -> DataFrame:
    """``(item, offset)`` for rows ``(user, item, value)`` without nulls, each pair of user and item at most once.

    Users have offsets a and items b, chosen so that the sum of ``(value - a - b)**2`` over all rows plus ``penalty``
    times the sum of all squared offsets is smallest. With a written out in terms of b, a linear system in b is left, in
    which each row of the matrix outweighs its other entries by ``penalty`` at least. It is solved by conjugate gradients,
    scaled by its diagonal. The remaining residual bounds the error: no offset is off by more than ``precision``. Each step
    sends one number per item to the rows and back by way of the users, and checkpoints a table of the items.
    """
    rows = rows.select("user", "item", "value").checkpoint()
    pairs, parts = rows.select("user", "item"), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user, by_item = pairs.repartition(parts, "user").persist(), pairs.repartition(parts, "item").persist()
    try:
        return _solved(rows, by_user, by_item, penalty, precision, max_steps)
    finally:
        by_user.unpersist()
        by_item.unpersist()


def _solved(
    rows: DataFrame, by_user: DataFrame, by_item: DataFrame, penalty: float, precision: float, max_steps: int,
) -> DataFrame:
    """The offsets; the pairs of user and item lie ready by either, so that a step only moves sums."""
    def shared(values: DataFrame) -> DataFrame:
        """What users' offsets take from each item if they explain ``value``."""
        users = values.groupBy("user").agg((F.sum("value") / (F.count(F.lit(1)) + F.lit(penalty))).alias("share"))
        return by_user.join(users, "user").groupBy("item").agg(F.sum("share").alias("shared"))

    def measured(state: DataFrame) -> tuple[float, float]:
        found = state.agg(F.sum(F.col("left") ** 2 / F.col("weight")), F.max(F.abs("left"))).first()
        return found[0] or 0.0, found[1] or 0.0

    weights = rows.groupBy("item").agg((F.count(F.lit(1)) + F.lit(penalty)).alias("weight"), F.sum("value").alias("total"))
    state = weights.join(shared(rows), "item").select(
        "item", "weight", F.lit(0.0).alias("offset"), (F.col("total") - F.col("shared")).alias("left")).withColumn(
        "way", F.col("left") / F.col("weight")).checkpoint()
    size, worst = measured(state)
    for _ in range(max_steps):
        if worst <= penalty * precision:
            return state.select("item", "offset")
        along = by_item.join(state.select("item", F.col("way").alias("value")), "item")
        watch = Observation()
        state = state.join(shared(along), "item").withColumn(
            "change", F.col("weight") * F.col("way") - F.col("shared")).drop("shared").observe(
            watch, F.sum(F.col("way") * F.col("change")).alias("slope")).checkpoint()
        step = size / watch.get["slope"]
        state = state.select(
            "item", "weight", (F.col("offset") + step * F.col("way")).alias("offset"),
            (F.col("left") - step * F.col("change")).alias("left"), "way")
        before = size
        size, worst = measured(state)
        state = state.withColumn("way", F.col("left") / F.col("weight") + size / before * F.col("way"))
    raise RuntimeError(f"offsets are not settled after {max_steps} steps")
