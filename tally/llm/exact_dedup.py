"""Exact duplicates, found by a 128-bit content hash and confirmed byte by byte.

Only built-in Spark expressions run here. Texts are grouped by hash with aggregates that combine before the
shuffle, so a text that fills a third of the corpus travels once per task. The smallest and the largest text of
a group are compared: where they differ, texts collided in the hash, and that group is split by its texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.blocks import stored
from tally.sources import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
    content_hash: Callable[[Column], Column] = _hash128,
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per input row.

    Texts are equal when they are identical after lower-casing A to Z; a null text equals an empty one. Of
    equal texts the row with the smallest id stays, or the largest with ``keep="largest"``. Rows that repeat the
    kept id all stay. A row without an id stays only if no row with an id has its text. Other columns of the
    input play no part.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("doc_id"), fold_ascii(F.col(text_col)).alias("text")).withColumn(
        "hash", content_hash(F.col("text")))
    groups = stored(rows.groupBy("hash").agg(
        best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        (F.min("text") == F.max("text")).alias("pure"),
    ), "content-groups")
    digest = F.sha2("text", 256).alias("text_sha256")
    found = rows.select("doc_id", "hash", digest).join(groups.where("pure").drop("pure"), "hash")
    mixed = groups.where("not pure").select("hash")
    if not mixed.isEmpty():
        collided = rows.join(mixed, "hash", "left_semi")
        by_text = stored(collided.groupBy("hash", "text").agg(
            best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "collided-texts")
        found = found.unionByName(collided.join(by_text, ["hash", "text"]).select(
            "hash", "doc_id", digest, "keep_id", "group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table; the latest id of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


#: States the result of ``document_exact_duplicates`` over a view of the same name as its table.
DOCUMENT_EXACT_DUPLICATES_SQL = """
WITH rows AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM rows WINDOW same AS (PARTITION BY text)
"""
