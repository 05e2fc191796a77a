"""Prepare the ``documents`` table for training: from raw texts to packed token sequences.

Each stage takes the documents that the stage before it kept, and its decisions hold for all later ones. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.blocks import stored
from tally.llm.exact_dedup import exact_duplicates
from tally.llm.near_dedup import near_duplicates
from tally.llm.packing import packed_documents
from tally.llm.quality import fit_quality, quality_score
from tally.llm.secrets import redact_secrets
from tally.sources import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, does not reject."""
    forest = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score("text", forest) >= 0.3)


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps. If ids repeat or are missing, rows are numbered by id first and judged by number."""
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        key = "document_number"
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.monotonically_increasing_id())
        rows = stored(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    dropped = stored(judge(rows, id_col=key).where("not kept").select(F.col("doc_id").alias(key)), "dropped-documents")
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest id."""
    return _kept(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return _kept(docs, near_duplicates)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4096."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def _remove(spark: SparkSession, path: str) -> None:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read back.

    Once a stage is written, the result of the one before it is removed, so only texts without secrets stay there.
    """
    docs, earlier = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = work_dir(spark, name)
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if earlier:
            _remove(spark, earlier)
        earlier = path
    return STAGES[-1][1](spark, docs, sf_dir)
