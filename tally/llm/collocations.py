"""Collocations: phrases whose parts occur together far more often than apart, found by best-first growth.

A phrase scores at most what the rarity of its first word and of its last word allows, so the words of a language are
opened from the rarest on. Phrases that begin or end with an open word are counted, pairs first, and longer phrases only
where all their pairs are frequent. Once the phrases found so far outscore whatever a word not yet open could add, the
language is settled; otherwise more words are opened, as many as the score reached so far calls for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.blocks import stored
from tally.llm.words import SPACE, column_bytes, hash_ranges, mix, slices, split_words
from tally.sources import read_table

#: Characters that part pieces; a phrase never crosses them.
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BITS, _SLICE = 1 << 26, 1 << 23


def _tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids of all words, the piece that each is in, where it stands in the bytes, and the row that it is from.

    The id of a word is a hash of it and of its language.
    """
    words = split_words(rows.column("text"), fold_case=True, space=SPACE | _BREAK)
    row = np.repeat(np.arange(len(rows)), np.diff(words.first))
    data, offsets = column_bytes(rows.column("lang"))
    lang = mix(hash_ranges(data, offsets[:-1], offsets[1:]))  # mixed again, or "de" in "en" would equal "en" in "de"
    pieces = np.cumsum(_BREAK[words.data])[words.starts] + row if len(row) else row
    return mix(words.hashes ^ lang[row]), pieces, words, row


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct key, and how often it occurs."""
    _, first, n = np.unique(keys, return_index=True, return_counts=True)
    return first, n


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 bytes of each range as a string."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text", _SLICE):
        ids, _, words, row = _tokens(rows)
        first, n = _counted(ids)
        yield pa.RecordBatch.from_arrays(
            [rows.column("lang").take(pa.array(row[first])), pa.array(ids.view(np.int64)[first]),
             _texts(words.data, words.starts[first], words.ends[first]), pa.array(n)], names=["lang", "id", "word", "n"])


def _bits(words: DataFrame, first: str, last: str) -> Broadcast:
    """A map of fixed size, 8 MB, with a bit set for each row's pair of ids; a single word is paired with itself."""
    place = F.shiftright(first, 7).bitwiseXOR(F.col(last)).bitwiseAND(F.lit(_BITS - 1))
    parts = words.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("map"))
    filled = np.zeros((_BITS >> 15, 1 << 12), dtype=np.uint8)
    for r in parts.toLocalIterator():
        filled[r["part"]] = np.frombuffer(r["map"], dtype=np.uint8)
    return words.sparkSession.sparkContext.broadcast(filled.ravel())


def _among(bits: Broadcast, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    place = ((first >> 7) ^ last) & (_BITS - 1)
    return (bits.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _phrase_counts(lengths: range, frequent: Broadcast, opened: Broadcast, pairs: Broadcast | None = None):
    """Counts of phrases that begin or end with an open word and whose words and known pairs are all frequent.

    The maps may hold more than was put into them, so some rarer phrases are counted, too, but none is missed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", _SLICE):
            hashes, pieces, _, _ = _tokens(rows)
            ids = hashes.view(np.int64)
            usable, end = _among(frequent, ids, ids), _among(opened, ids, ids)
            follows = usable[:-1] & usable[1:] & (pieces[:-1] == pieces[1:])
            if pairs:  # pairs without an open word were not counted
                follows &= ~(end[:-1] | end[1:]) | _among(pairs, ids[:-1], ids[1:])
            joined = np.r_[0, np.cumsum(follows)]
            for size in lengths:
                n = max(0, len(ids) - size + 1)
                whole = joined[size - 1:][:n] - joined[:n] == size - 1
                at = np.flatnonzero(whole & (end[:n] | end[size - 1:]))
                keys = hashes[at]
                for k in range(1, size):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k])
                first, times = _counted(keys)
                phrases = ids[at[first][:, None] + np.arange(size)].ravel()
                offsets = np.arange(len(first) + 1, dtype=np.int32) * size
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(offsets), pa.array(phrases)), pa.array(times)], names=["phrase", "n"])

    return run


def _ranked(counts: DataFrame, opened: DataFrame, singles: DataFrame, most: int) -> DataFrame:
    """``(lang, phrase, a, l, r, total, score, place)`` of the best phrases between open words; ties share a place."""
    ends = opened.select("id", "lang", "total")
    found = counts.withColumnRenamed("n", "a").join(ends, F.col("phrase")[0] == F.col("id")).drop("id").join(
        ends.select("id"), F.element_at("phrase", -1) == F.col("id"), "left_semi")
    wider = counts.where(F.size("phrase") > 2).select(F.explode(F.array(
        F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))).alias("phrase"), "n")
    covered = wider.groupBy("phrase").agg(F.max("n").alias("a"))
    found = found.join(covered, ["phrase", "a"], "left_anti")
    cuts = found.withColumn("k", F.explode(F.expr("sequence(1, size(phrase) - 1)")))
    parts = counts.unionByName(singles)
    scored = cuts.join(
        parts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), F.expr("slice(phrase, 1, k)") == F.col("left")).join(
        parts.select(F.col("phrase").alias("right"), F.col("n").alias("r")),
        F.expr("slice(phrase, k + 1, size(phrase) - k)") == F.col("right"))
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(total as decimal(19))) div "
                   "(cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = scored.groupBy("lang", "total", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    return lowest.select("lang", "total", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "place", F.rank().over(order)).where(F.col("place") <= most)


def _rarest(words: DataFrame, many: int) -> DataFrame:
    """``(lang, reach)``: the frequency up to which a language has at least so many words, or its greatest."""
    levels = words.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("words")).withColumn(
        "upto", F.sum("words").over(Window.partitionBy("lang").orderBy("n")))
    return levels.groupBy("lang").agg(
        F.coalesce(F.min(F.when(F.col("upto") >= many, F.col("n"))), F.max("n")).alias("reach"), F.max("n").alias("top"))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 2000, least: int = 100, longest: int = 5,
    ahead: int = 50,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of each language.

    A to Z are lower-cased. Texts are split at ``.,;:!?`` and line breaks into pieces, and those at spaces and tabs into
    words. Phrases have 2 to ``longest`` words and occur ``a >= least`` times within pieces. Cut in two, with parts that
    occur ``l`` and ``r`` times, a phrase scores ``floor(1000 * a * n / (l * r))``, where ``n`` counts all words of the
    language; its lowest-scoring cut counts, the first of equal ones. A phrase is left out if a longer one that contains it
    occurs as often. Equal scores go by ``a``, falling, then by the phrase's bytes.

    A null language is ``und``, and a null text has no words. Rows may repeat; other columns play no part. Words that
    occur up to ``ahead * least`` times are opened first. Words are told apart by 64-bit hashes once their own counts are known.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(texts.mapInArrow(_word_counts, "lang string, id long, word string, n long").groupBy(
        "lang", "word").agg(F.min("id").alias("id"), F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(words.where(F.col("n") >= least).join(totals, "lang"), "frequent-words")
    singles, frequent = words.select(F.array("id").alias("phrase"), "n"), _bits(words, "id", "id")
    many, settled = 10 * most, []
    open_languages = stored(words.groupBy("lang").agg(F.max("n").alias("top")).select(
        "lang", F.least("top", F.lit(ahead * least)).alias("reach"), "top"), "open-languages")
    while not open_languages.isEmpty():
        opened = stored(words.join(open_languages, "lang").where(F.col("n") <= F.col("reach")), "open-words")
        ends, some = _bits(opened, "id", "id"), texts.join(open_languages.select("lang"), "lang", "left_semi")

        def counted(*how) -> DataFrame:
            return stored(some.mapInArrow(_phrase_counts(*how), "phrase array<long>, n long").groupBy("phrase").agg(
                F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")

        pairs = counted(range(2, 3), frequent, ends)
        longer = counted(range(3, longest + 1), frequent, ends, _bits(
            pairs.select(F.col("phrase")[0].alias("first"), F.col("phrase")[1].alias("last")), "first", "last"))
        best = stored(_ranked(pairs.unionByName(longer), opened, singles, most), "best-phrases")
        # A phrase with a word beyond the reach at either end scores at most 1000 * total / (reach + 1).
        state = open_languages.join(words.select("lang", "total").distinct(), "lang").join(best.groupBy("lang").agg(
            F.count(F.lit(1)).alias("found"), F.min("score").alias("score")), "lang", "left")
        enough = F.coalesce(F.col("found") >= most, F.lit(False))
        call = F.expr("cast(1000 * total div greatest(score, 1) as long)")
        many *= 10
        state = state.join(_rarest(words, many).select("lang", F.col("reach").alias("further")), "lang").withColumn(
            "next", F.least("top", F.when(enough, call).otherwise(F.greatest("further", 2 * F.col("reach")))))
        open_languages = stored(state.where(F.col("next") > F.col("reach")).select(
            "lang", F.col("next").alias("reach"), "top"), "open-languages")
        settled.append(best.join(open_languages.select("lang"), "lang", "left_anti"))
    return _named(settled, words, most)


def _named(settled: list[DataFrame], words: DataFrame, most: int) -> DataFrame:
    """The best phrases with their words, ranked; those that tie with the last place are told apart by their text."""
    best = words.sparkSession.createDataFrame([], (
        "lang string, total long, phrase array<long>, a long, l long, r long, score long, place int"))
    for some in settled:
        best = best.unionByName(some)
    spelled = best.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id").groupBy(
        *best.columns).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    text = F.array_join(F.col("spelled")["word"], " ")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return spelled.withColumn("text", text).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r",
        F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in the whole ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
