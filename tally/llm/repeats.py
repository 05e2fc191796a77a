"""Passages that repeat across documents, found from winnowed anchors and extended word by word.

Every window of ``least`` words is named by the smallest hash of the six-word grams in it, its anchor, so equal
windows share an anchor. Neighbouring windows with one anchor form a segment. Only segments whose anchor occurs
again are joined. Whole segments are compared first; where two of one anchor differ, the match is extended window
by window. The windows found repeated join up to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.blocks import by_row, stored
from tally.llm.words import RangeHasher, Words, column_bytes, run_hashes, slices, split_words
from tally.operators.joins import splittable
from tally.sources import read_table

GRAM = 6


def _anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` grams the position of its smallest, the last one if several are equal."""
    best, size = np.arange(len(grams)), 1

    def lower(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(grams[right] <= grams[left], right, left)

    while 2 * size <= span:
        best = lower(best[:len(best) - size], best[size:])
        size *= 2
    shift = span - size
    return lower(best[:len(best) - shift], best[shift:]) if shift else best


def _segments(words: Words, least: int) -> tuple[np.ndarray, ...]:
    """Text number, first word, number of windows, anchor hash and content hash of every segment."""
    n = max(0, len(words.hashes) - least + 1)
    if not n:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    grams = run_hashes(words.hashes, GRAM)
    anchor = _anchors(grams, least - GRAM + 1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = text[:n] == text[least - 1:]
    begins = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1:n] != text[:n - 1])]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(inside & np.r_[begins[1:] | ~inside[1:], True]) + 1
    content = RangeHasher(words.hashes)(starts, ends + least - 1)
    number = text[starts]
    return number, starts - words.first[number], ends - starts, grams[anchor[starts]], content


def _segment_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            text, start, windows, anchor, content = _segments(split_words(rows.column("text")), least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 rows.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(windows.astype(np.int32))],
                names=["anchor", "content", "doc_id", "start", "windows"])

    return run


def _window_rows(least: int):
    """The windows of the listed segments, one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            words = split_words(rows.column("text"))
            parts = rows.column("segments")
            owner = np.repeat(np.arange(len(rows)), np.diff(parts.offsets.to_numpy()))
            listed = parts.flatten()
            start, windows, anchor = (listed.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            owner, anchor = np.repeat(owner, windows), np.repeat(anchor, windows)
            first = np.cumsum(windows) - windows
            start = np.repeat(start - first, windows) + np.arange(len(owner))
            at = words.first[owner] + start
            content = RangeHasher(words.hashes)(at, at + least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content.view(np.int64)), rows.column("doc_id").take(pa.array(owner)),
                 pa.array(start.astype(np.int32))],
                names=["anchor", "content", "doc_id", "start"])

    return run


def _later(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose content occurs earlier too, and one row for each content's first place."""
    first = rows.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
    joined = rows.join(splittable(first.where("times > 1")), ["anchor", "content"])
    return joined.where(F.struct("doc_id", "start") > F.col("first")).drop("first", "times"), first


def repeated_runs(docs: DataFrame, least: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, start, windows)``: runs of windows of ``least`` words that occur earlier in the corpus too.

    Words are numbered from 0. Earlier means in a document with a smaller id, or further ahead in the same one.
    A run of ``windows`` windows covers ``windows + least - 1`` words. Rows that repeat an id are documents of their own,
    one after the other, and those without an id come last.
    """
    return by_row(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), lambda rows: _runs(rows, least))


def _runs(docs: DataFrame, least: int) -> DataFrame:
    """The repeated runs of documents with different ids."""
    if least < GRAM:
        raise ValueError(f"a repeat has at least {GRAM} words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    segments = docs.mapInArrow(
        _segment_rows(least), f"anchor long, content long, doc_id {kind}, start int, windows int")
    seeds = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                   "repeated-anchors")
    met = stored(segments.join(seeds, "anchor"), "seeded-segments")
    repeated, first = _later(met)
    contents = stored(first.select("anchor", "content", "first.*"), "segment-contents")
    differing = stored(contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                       "differing-anchors")
    open_ends = contents.join(differing, "anchor").join(met, ["anchor", "content", "doc_id", "start"])
    listed = open_ends.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("segments"))
    windows = stored(docs.join(listed, "doc_id").mapInArrow(
        _window_rows(least), f"anchor long, content long, doc_id {kind}, start int"), "open-windows")
    return repeated.select("doc_id", "start", "windows").unionByName(
        _later(windows)[0].select("doc_id", "start", F.lit(1).alias("windows")))


def _cut(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            data, offsets = column_bytes(rows.column("text"))
            whole, cuts, runs = data.tobytes(), offsets.tolist(), rows.column("runs").to_pylist()
            kept, n_words, n_removed = [], [], []
            for lo, hi, found in zip(cuts[:-1], cuts[1:], runs):
                words = whole[lo:hi].split()
                n_words.append(len(words))
                if found:
                    covered = np.zeros(len(words) + 1, dtype=np.int64)
                    for r in found:
                        covered[r["start"]] += 1
                        covered[r["start"] + r["windows"] + least - 1] -= 1
                    words = [w for w, c in zip(words, np.cumsum(covered).tolist()) if not c]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return run


def without_repeats(docs: DataFrame, least: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: every text less the words that an earlier repeat covers.

    The kept words are joined by single spaces. One row per input row, also if ids repeat or are missing; a null text has
    no words. See ``repeated_runs`` for what repeats.
    """
    return by_row(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), lambda rows: _without(rows, least))


def _without(rows: DataFrame, least: int) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()
    runs = _runs(rows, least).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return rows.join(runs, "doc_id", "left").mapInArrow(
        _cut(least), f"doc_id {kind}, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words or more are cut."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
