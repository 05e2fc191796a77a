"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Every document becomes a set of hashed word shingles and 200 minima. Bands of five minima name buckets; the low
four bits of each minimum are packed into a signature. Inside a bucket, signatures are compared by counting
bits, and the estimate is corrected for bits that agree by chance. That leaves small families of possible
duplicates, in which all shingle sets are compared exactly. Documents with equal sets are one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.blocks import TASK, Linked, by_row, in_blocks, pairs_within, perhaps_in, stored
from tally.llm.words import mix, release_memory, run_hashes, slices, split_words
from tally.operators.graph import connected_components
from tally.operators.joins import splittable
from tally.sources import read_table

#: A pair of similarity 0.75 shares none of 40 bands of 5 minima in 2 of 100,000 cases.
BANDS, ROWS, BITS = 40, 5, 4
MINIMA = BANDS * ROWS
_LANES = -(-MINIMA * BITS // 64)
_EVERY = np.uint64(0x1111111111111111)
#: Memberships, and shingles, that one side of a comparing task holds.
BUCKET_BLOCK, SHINGLE_BLOCK = 4_000, 1_000_000

_random = np.random.default_rng(7)
_A = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes; a text of fewer words is one shingle, none if empty."""
    words = split_words(column, fold_case=True)
    runs = run_hashes(words.hashes, size)
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= size:
            yield np.unique(runs[lo:hi - size + 1])
        else:
            yield run_hashes(words.hashes[lo:hi], hi - lo) if hi > lo else runs[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(low, (short[at:at + 256, None] * _A + _B).min(axis=0), out=low)
    return low


def pack(lows: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, side by side in 64-bit lanes."""
    nibbles = np.zeros((len(lows), _LANES * 16), dtype=np.uint64)
    nibbles[:, :MINIMA] = lows & np.uint32(15)
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(BITS)
    return (nibbles.reshape(len(lows), _LANES, 16) << shifts).sum(axis=2, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: minima that agree, less those that agree by chance."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    agree = 1 - np.bitwise_count(x & _EVERY).sum(axis=1) / MINIMA
    return (agree - 0.5**BITS) / (1 - 0.5**BITS)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            sets = list(shingle_sets(rows.column("text"), size))
            lows = np.stack([minima(s) for s in sets])
            salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
            keys = np.broadcast_to(salt, (len(sets), BANDS))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lows[:, k::ROWS])
            full = np.array([len(s) > 0 for s in sets])
            packed = pack(lows)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([k if ok else None for k, ok in zip(keys.view(np.int64), full)], pa.list_(pa.int64())),
                pa.array([p.tobytes() if ok else None for p, ok in zip(packed, full)], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return run


def _fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0xA0761D6478BD642F)).sum()]).tobytes()


def _alike(least: float):
    """In each bucket, tie documents whose signatures may belong to a pair over the threshold."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "doc_id"], ignore_index=True)
        signatures = np.frombuffer(b"".join(rows.signature), dtype=np.uint64).reshape(len(rows), _LANES)
        linked = Linked(len(rows))
        for a, b in pairs_within(rows.bucket.to_numpy(), rows.own.to_numpy()):
            near = linked.labels[a] != linked.labels[b]
            a, b = a[near], b[near]
            close = estimate(signatures[a], signatures[b]) >= least
            linked.join(a[close], b[close])
        return _stars(rows.doc_id.to_numpy(), linked.labels)

    return run


def _confirm(size: int, similarity: float):
    """In each family, tie documents whose whole shingle sets reach the similarity."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["family", "doc_id"], ignore_index=True)
        sets = list(shingle_sets(pa.array(rows.text, pa.large_string()), size))
        own, groups = rows.own.to_numpy(), rows.family.to_numpy()
        linked = Linked(len(rows))
        bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            _confirm_family(sets[lo:hi], own[lo:hi], lo, linked, similarity)
        ids = rows.doc_id.to_numpy()
        del rows, sets
        release_memory()
        return _stars(ids, linked.labels)

    return run


def _confirm_family(sets: list[np.ndarray], own: np.ndarray, at: int, linked: Linked, similarity: float) -> None:
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), dtype=np.int32)
    crossing = own.min() != own.max()
    rows = np.arange(len(sets))
    for i in rows[:-1]:
        labels = linked.labels[at:at + len(sets)]
        if (labels == labels[0]).all():
            return
        ids = flat[starts[i]:starts[i] + sizes[i]]
        marked[ids] = 1
        shared = np.add.reduceat(marked[flat], starts)
        marked[ids] = 0
        hit = (100 * shared >= round(100 * similarity) * (sizes + sizes[i] - shared)) & (rows > i)
        if crossing:
            hit &= own != own[i]
        found = at + rows[hit]
        linked.join(np.full(len(found), at + i), found)


def _stars(ids: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    tied = labels != np.arange(len(labels))
    return pd.DataFrame({"src": ids[tied], "dst": ids[labels[tied]]}).drop_duplicates()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: float = 0.75,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per input row.

    Two documents are linked when the Jaccard similarity of their sets of ``size``-word shingles (A to Z
    lower-cased) is at least ``similarity``. ``component_id`` is the smallest id reachable over links, and the
    document that bears it is kept. A text that is null or has no words has no shingles and links with nothing.
    Rows that repeat an id are documents of their own, of which the first may be kept; those without an id come last.
    Other columns of the input play no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return by_row(docs, lambda rows: _components(rows, size, similarity), "component_id")


def _components(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The components of documents with different ids."""
    sketches = stored(docs.mapInArrow(
        _sketch(size),
        "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"), "sketches")
    usable = sketches.where("doc_id is not null and set_key is not null")
    first = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    one_each = stored(usable.join(first, ["doc_id", "set_key"], "left_semi"), "distinct-sketches")
    families = _families(one_each, similarity)
    links = _links(docs, one_each, families, size, similarity)
    parts = connected_components(first.select(F.col("doc_id").alias("id")), links)
    labels = stored(
        first.join(parts.withColumnRenamed("id", "doc_id"), "doc_id").select("set_key", "component"), "set-components")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _families(sketches: DataFrame, similarity: float) -> DataFrame:
    """``(doc_id, family)`` of the documents that may have a near duplicate, found in shared buckets."""
    error = (similarity * (1 - similarity) / MINIMA) ** 0.5 / (1 - 0.5**BITS)
    members = sketches.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = stored(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-buckets")
    total = shared.agg(F.sum("n")).first()[0] or 0
    met = perhaps_in(members, "bucket", shared.select("bucket")).join(shared, "bucket").join(sketches.select("doc_id", "signature"), "doc_id")
    ties = stored(in_blocks(met, "bucket", "doc_id", F.col("n"), total, BUCKET_BLOCK).groupBy(*TASK).applyInPandas(
        _alike(similarity - 5 * error), "src long, dst long"), "possible-links")
    ends = ties.select(F.col("src").alias("id")).union(ties.select("dst")).distinct()
    return stored(connected_components(ends, ties).select(
        F.col("id").alias("doc_id"), F.col("component").alias("family")), "families")


def _links(docs: DataFrame, sketches: DataFrame, families: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs that tie together all documents of a family that are linked, directly or through others."""
    weighed = families.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    weights = weighed.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    members = stored(families.join(splittable(weights), "family"), "family-weights")
    total = weighed.agg(F.sum("n_shingles")).first()[0] or 0
    texts = perhaps_in(docs, "doc_id", members.select("doc_id")).join(members, "doc_id")
    return stored(
        in_blocks(texts, "family", "doc_id", F.col("weight"), total, SHINGLE_BLOCK).groupBy(*TASK).applyInPandas(
            _confirm(size, similarity), "src long, dst long"), "links")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
