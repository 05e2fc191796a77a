"""Comparing the rows of a group with each other, in blocks that keep every task small.

Small groups are binned, many to a task. A group heavier than one block is dealt over several, and every two
of its blocks meet in a task of their own, so no task ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.sources import work_dir

#: Columns that ``in_blocks`` adds: the task's key, and which block of a divided group a row is from.
TASK = ["bin", "left", "right"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back: later steps and lost executors start from it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_row(rows: DataFrame, find: Callable[[DataFrame], DataFrame], *references: str) -> DataFrame:
    """What ``find`` says about rows whose ``doc_id`` may repeat or be missing: one result per row.

    Unless all ids are there and differ, ``find`` sees the rows numbered in the order of their ids, those without one last.
    In its result, ``doc_id`` and the ``references``, columns that name other rows, are turned back into ids.
    """
    if rows.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return find(rows)
    ordered = rows.orderBy(F.col("doc_id").asc_nulls_last(), F.monotonically_increasing_id())
    numbered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    found = find(numbered.drop("doc_id").withColumnRenamed("row", "doc_id"))
    columns = found.columns
    for column in ("doc_id", *references):
        names = numbered.select(F.col("row").alias(column), F.col("doc_id").alias("name"))
        found = found.join(names, column, "left").drop(column).withColumnRenamed("name", column)
    return found.select(columns)


def perhaps_in(rows: DataFrame, column: str, keys: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The rows whose integer ``column`` may be among the keys (a table of one column), ahead of a join on it.

    Keys set bits of a map whose size is fixed, 8 MB, whatever their number. Rows that match no set bit have no
    partner and need not be shuffled; the join itself drops those that pass by chance.
    """
    place = F.pmod(F.xxhash64(F.col(keys.columns[0]).cast("long")), F.lit(bits))
    filled = np.zeros(bits // 8, dtype=np.uint8)
    for r in keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("map")).toLocalIterator():
        # Bucket 0 holds place 0 alone, and the others the 32,768 places up to a multiple of that.
        at = (r["part"] % (bits // 32768)) * 4096
        filled[at:at + 4096] |= np.frombuffer(r["map"], dtype=np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def found(part: pa.Array, position: pa.Array) -> pa.Array:
        at = (part.to_numpy() % (bits // 32768)) * 32768 + position.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    own = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits))
    return rows.where(F.col(column).isNotNull()).where(found(F.bitmap_bucket_number(own), F.bitmap_bit_position(own)))


def in_blocks(rows: DataFrame, key: str, spread: str, weight: Column, total: int, block: int) -> DataFrame:
    """Rows with task columns ``bin, left, right`` and ``own`` (the row's own block).

    ``weight`` is the summed weight of the row's whole group, ``total`` that of all groups and ``block`` what
    one task may hold of either side. ``spread`` names the column that deals a heavy group's rows to blocks.
    """
    bins = max(1, -(-total // block))
    n = F.ceil(weight / F.lit(block)).cast("int")
    dealt = rows.withColumn("blocks", F.greatest(n, F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64(spread, F.lit(1)), F.col("blocks")).cast("int")
    )
    small = F.col("blocks") == 1
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *rows.columns,
        "own",
        F.when(small, F.pmod(F.xxhash64(key), F.lit(bins))).otherwise(F.xxhash64(key)).alias("bin"),
        F.least("own", "other").alias("left"),
        F.greatest("own", "other").alias("right"),
    )


def pairs_within(groups: np.ndarray, own: np.ndarray):
    """Yield index arrays ``(a, b)`` of the pairs a task must compare: rows sorted by group, each group's pairs
    once, and across blocks only pairs from different blocks."""
    n, crossing = len(groups), len(own) > 0 and own.min() != own.max()
    for gap in range(1, n):
        a = np.flatnonzero(groups[gap:] == groups[:-gap])
        if not len(a):
            return
        b = a + gap
        if crossing:
            keep = own[a] != own[b]
            a, b = a[keep], b[keep]
        yield a, b


class Linked:
    """Which rows hang together, as labels; a label is the first row of its set."""

    def __init__(self, n: int):
        self.labels = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.labels[a], self.labels[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (up := self.labels[self.labels] != self.labels).any():
                self.labels = np.where(up, self.labels[self.labels], self.labels)
