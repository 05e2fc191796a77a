"""A quality classifier: gradient-boosted trees over statistics of whole texts.

Spark's tree learner works on histograms of binned features. The trees it fits are laid out as arrays, and tasks
walk all rows of a batch down all trees at once with numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tally.llm.blocks import stored
from tally.llm.words import column_bytes, cuts, split_words
from tally.sources import read_table

_CLASSES = [
    [*range(65, 91)], [*range(97, 123)], [*range(48, 58)], [9, 10, 11, 12, 13, 32], [*range(128, 256)],
    [ord(c) for c in ".,;:?'\"()-"], [ord("!")], [ord("|")], [ord(c) for c in "#$%&*@~^+=<>{}[]\\/_`"], [10],
]
N_FEATURES = len(_CLASSES) + 8


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of character classes, length, and how words vary and repeat."""
    parts = [_statistics_of(column.slice(at, to - at)) for at, to in cuts(column)]
    return np.concatenate([np.zeros((0, N_FEATURES)), *parts])


def _statistics_of(column: pa.Array) -> np.ndarray:
    words = split_words(column)
    out = np.zeros((len(column), N_FEATURES))
    in_class = np.zeros((256, len(_CLASSES)))
    for k, members in enumerate(_CLASSES):
        in_class[members, k] = 1
    offsets = column_bytes(column)[1]
    lengths = words.ends - words.starts
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        size, n = offsets[i + 1] - offsets[i], b - a
        if not n:
            continue
        hashes, sizes = words.hashes[a:b], lengths[a:b]
        counts = np.unique(hashes, return_counts=True)[1]
        out[i, :len(_CLASSES)] = np.bincount(words.data[offsets[i]:offsets[i + 1]], minlength=256) @ in_class / size
        out[i, len(_CLASSES):] = (
            np.log1p(size), np.log1p(n), sizes.mean(), sizes.std(), len(counts) / n, counts.max() / n,
            (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0, (sizes == 1).mean())
    return out


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(column: pa.Array) -> pa.Array:
    rows = text_statistics(column)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * N_FEATURES, pa.int32()), pa.array(rows.ravel()))


class Forest(NamedTuple):
    """Trees as arrays of one row per tree; a leaf has feature -1 and its own place as both children."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        rows, trees = np.arange(len(features))[:, None], np.arange(len(self.feature))
        at = np.zeros((len(features), len(trees)), dtype=np.int64)
        while ((feature := self.feature[trees, at]) >= 0).any():
            goes_left = features[rows, feature] <= self.limit[trees, at]
            at = np.where(goes_left, self.left[trees, at], self.right[trees, at])
        return 1 / (1 + np.exp(-2 * self.value[trees, at].sum(axis=1)))


def flatten(model: GBTClassificationModel) -> Forest:
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes, waiting = [], [tree._call_java("rootNode")]
        while waiting:  # children are numbered in the order in which they are met
            node = waiting.pop(0)
            if node.subtreeDepth() == 0:
                nodes.append((-1, 0.0, len(nodes), len(nodes), weight * node.prediction()))
            else:
                first = len(nodes) + len(waiting) + 1
                nodes.append((node.split().featureIndex(), node.split().threshold(), first, first + 1, 0.0))
                waiting += [node.leftChild(), node.rightChild()]
        trees.append(nodes)
    most = max(map(len, trees))
    padded = np.array([t + [(-1, 0.0, 0, 0, 0.0)] * (most - len(t)) for t in trees])
    feature, limit, left, right, value = np.moveaxis(padded, 2, 0)
    return Forest(feature.astype(int), limit, left.astype(int), right.astype(int), value)


def held_out(id_col: str | Column) -> Column:
    """Rows never learnt from: those whose id as text has a CRC-32 that 5 divides."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 50_000, trees: int = 20) -> Forest | None:
    """Fit on documents labelled 0 or 1 in ``labels.quality``, or return None if they do not hold both labels.

    Of more than ``most`` usable labels, about that many are taken by a hash of the id.
    """
    usable = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where(
        "doc_id is not null and label in (0, 1)").where(~held_out("doc_id")).dropDuplicates(["doc_id"])
    n = usable.count()
    if n > most:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / n))
    # At most about ``most`` labels are left, so they can be broadcast; only their documents are looked at.
    learnt = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
    rows = stored(learnt.select(
        array_to_vector(_statistics("text")).alias("features"), "label"), "quality-training")
    if rows.select("label").distinct().count() < 2:
        return None
    return flatten(GBTClassifier(maxIter=trees, maxDepth=4, maxBins=64, stepSize=0.3, seed=1).fit(rows.coalesce(4)))


def quality_score(text: str | Column, forest: Forest | None) -> Column:
    """The probability that a text is good; 0.5 throughout if there is no forest."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(forest.scores(text_statistics(column)) if forest else np.full(len(column), 0.5))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per document; null texts are scored as empty ones.

    Rows that repeat an id are scored by their own texts, and all of them are learnt from if the id has a label.
    """
    score = quality_score("text", fit_quality(docs, labels))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the ``labels`` table."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
