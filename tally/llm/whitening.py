"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The number of eigenvalues above a value is read from the signs of an LDLt factorization of the shifted covariance.
Bisecting on these counts isolates each leading eigenvalue, Rayleigh quotient iteration converges to it cubically, and
two more counts around it certify its number. Vectors stay on the executors; only sums over them, a matrix with a row
and a column per dimension, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.blocks import stored
from tally.sources import read_table

#: Scaled entries must stay below this, so that sums over 4 billion vectors fit into 64 bits.
_LARGEST = 1 << 31
_EPS = np.finfo(float).eps


def above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``value``.

    The shifted matrix is factored into LDLt with blocks of one or two rows, pivots chosen by Bunch and Parlett's rule.
    By Sylvester's law of inertia D has as many positive eigenvalues as the matrix; a block of two rows has one.
    """
    a = matrix - value * np.eye(len(matrix))
    count = 0
    while len(a):
        off = np.abs(a - np.diag(np.diag(a)))
        i = int(np.argmax(np.abs(np.diag(a))))
        r, s = np.unravel_index(np.argmax(off), off.shape)
        pivot = [i] if abs(a[i, i]) >= 0.6404 * off[r, s] else [int(r), int(s)]
        block = a[np.ix_(pivot, pivot)]
        if not block.any():
            return count
        rest = np.delete(np.arange(len(a)), pivot)
        count += len(pivot) == 2 or block[0, 0] > 0
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return count


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out. Equal ones get orthogonal vectors of their common space.
    """
    d = len(matrix)
    top = np.abs(matrix).sum(axis=1).max(initial=0)
    slack = 64 * d * _EPS * top
    positive = above(matrix, slack) if top else 0
    values, vectors, random_numbers = [], np.zeros((d, 0)), np.random.default_rng(1)
    for number in range(1, min(most, positive) + 1):
        low, high = _isolated(matrix, number, slack, 2 * top)
        value, vector = _refined(matrix, low, high, vectors, random_numbers.normal(size=d))
        if not above(matrix, value - slack) >= number > above(matrix, value + slack):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _isolated(matrix: np.ndarray, number: int, low: float, high: float) -> tuple[float, float]:
    """An interval around the eigenvalue of this number whose neighbourhood, as wide again, holds no other one.

    If others equal it up to rounding, there is none; then the interval is as narrow as rounding allows.
    """
    narrow = low / 4
    while (width := high - low) > narrow:
        if above(matrix, low - width) == number and above(matrix, high + width) == number - 1:
            break
        middle = (low + high) / 2
        low, high = (middle, high) if above(matrix, middle) >= number else (low, middle)
    return low, high


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray, vector: np.ndarray,
             ) -> tuple[float, np.ndarray]:
    """The eigenvalue in an interval and its unit vector, orthogonal to those found before."""
    middle, unit = (low + high) / 2, np.eye(len(matrix))
    shift, best, least = middle, (middle, vector), np.inf
    for turn in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * _EPS * high) * unit, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        residual = np.linalg.norm(matrix @ vector - quotient * vector)
        inside = low - _EPS * high <= quotient <= high + _EPS * high
        if inside and residual >= least:
            break
        if inside:
            best, least = (quotient, vector), residual
        # The first steps, and all while the quotient is outside, are taken from the middle: it leads to this value only.
        shift = quotient if inside and turn > 2 else middle
    return best


class Sums(NamedTuple):
    """The number of vectors, their sum per dimension, and their covariance (divisor: their number)."""

    n: int
    total: np.ndarray
    covariance: np.ndarray


def _rows(column: pa.Array, kind: str) -> np.ndarray:
    """Packed vectors of equal length as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _summed(vectors: DataFrame, kind: str) -> Sums | None:
    """Sums over packed vectors; products are taken of centred values only. None if there is no vector."""
    number = "long" if kind == "<i8" else "double"

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                x = _rows(batch.column(0), kind)
                n, total = n + len(x), total + x.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n] * len(total)), pa.array(np.arange(len(total))), pa.array(total)], ["n", "i", "total"])

    sums = vectors.mapInArrow(totals, f"n long, i long, total {number}").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["total"] for r in sums])
    mean = total / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((len(mean), len(mean)))
        for batch in batches:
            x = _rows(batch.column(0), kind) - mean
            out += x.T @ x
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(out[i, j])], ["i", "j", "product"])

    covariance = np.zeros((len(mean), len(mean)))
    for r in vectors.mapInArrow(products, "i long, j long, product double").groupBy("i", "j").agg(
            F.sum("product").alias("product")).toLocalIterator():
        covariance[r["i"], r["j"]] = covariance[r["j"], r["i"]] = r["product"] / n
    return Sums(n, total, covariance)


def _scaled(scale: float):
    """Entries times ``scale``, rounded down, packed as 64-bit integers; vectors with unusable entries are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            entries = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            usable = np.abs(entries) < _LARGEST  # not so for NaN, which also stands for null
            ends, bad = np.cumsum(sizes), np.r_[0, np.cumsum(~usable)]
            kept = np.flatnonzero((sizes > 0) & (bad[ends] == bad[ends - sizes]))
            x = np.where(usable, entries, 0).astype("<i8")
            packed = [x[ends[i] - sizes[i]:ends[i]].tobytes() for i in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(kept)), pa.array(packed, pa.binary())], ["vec_id", "x"])

    return run


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: float = 256,
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, one row per usable row and component.

    Entries are multiplied by ``scale`` and rounded down. The components are fitted on the ``n`` distinct vectors that
    result, so repeated rows have no weight, and are numbered from 1 by falling variance; ``explained`` is a component's
    share of all variance. ``deviation`` is the exact sum of ``(n * entry - sum of entries)`` squared over all dimensions.
    ``identity_error`` says how far the covariance of the whitened vectors is from the identity at most.

    Rows are left out if the vector is null or empty, holds null or non-finite entries or some of 2^31 and more after
    scaling, or has another length than most (of the commonest lengths, the greatest counts). Components without variance
    are left out, so there may be fewer than asked for, or none. Ids may repeat or be null; other columns play no part.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = stored(vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(
        _scaled(scale), f"vec_id {kind}, x binary"), "scaled-vectors")
    size = F.octet_length("x")
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(size == (common["size"] if common else 0))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = _summed(distinct, "<i8")
    values, axes = leading(fit.covariance, components) if fit else (np.zeros(0), np.zeros((0, 0)))

    def whitened(column: pa.Array) -> np.ndarray:
        return (_rows(column, "<i8") - fit.total / fit.n) @ axes / np.sqrt(values)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([y.tobytes() for y in whitened(batch.column(0))])], ["y"])

    error = 0.0
    if len(values):
        error = float(np.abs(_summed(distinct.mapInArrow(packed, "y binary"), "<f8").covariance - np.eye(len(values))).max())
    explained = values / np.trace(fit.covariance) if fit else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _rows(batch.column("x"), "<i8")
            fits = x.shape[1] * (float(fit.n) * np.abs(x).max() + np.abs(fit.total).max()) ** 2 < 2.0**62
            from_mean = fit.n * x.astype(np.int64 if fits else object) - fit.total
            deviation = [Decimal(int(v)) for v in (from_mean**2).sum(axis=1)]
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(whitened(batch.column("x")).ravel()),
                pa.array(np.tile(explained, len(batch)))], ["vec_id", "component", "deviation", "whitened", "explained"])

    out = rows.mapInArrow(
        run, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select("vec_id", "component", F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
                      "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``embeddings`` table on its four leading components; a deviation of 2^63 or more is null."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
