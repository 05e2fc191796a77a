"""Packing tokenized documents into sequences of fixed length, by exact complements and then best fit.

Which piece goes where depends only on how many pieces there are of each length. That table has at most one row
per length, so the plan is made once from it: sequences are filled exactly with one, two or three pieces that sum to
the gap beside a longer one, and what is left goes where it leaves the smallest gap. The plan's rows cover ranges of
equally long pieces, and Spark deals the pieces out to them.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.blocks import stored
from tally.llm.pretokens import Ragged, Remembered
from tally.llm.words import slices, split_words
from tally.sources import read_table

_PARTING = "<|startoftext|>"


@lru_cache(maxsize=1)
def _encoder(model_file: bytes) -> Remembered:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
    tokenizer = Tokenizer.from_str(model_file.decode())
    parting = tokenizer.token_to_id(_PARTING)

    def encode(words: list[bytes]) -> list[bytes]:
        """Ids of each word. Many words are encoded at once, parted by a special token."""
        out: list[bytes] = []
        for at in range(0, len(words), 20_000):
            lines = [[w.decode() for w in words[i:i + 200]] for i in range(at, min(at + 20_000, len(words)), 200)]
            joined = tokenizer.encode_batch_fast([_PARTING.join(line) for line in lines], add_special_tokens=False)
            for line, encoding in zip(lines, joined):
                ids = np.array(encoding.ids, dtype="<u4")
                cuts = np.flatnonzero(ids == parting)
                if len(cuts) != len(line) - 1:  # a word holds the special token itself
                    out += [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in line]
                    continue
                packed = ids.tobytes()
                out += [packed[4 * lo:4 * hi] for lo, hi in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])]
        return out

    return Remembered(encode)


def token_ids(column: pa.Array, model_file: bytes) -> Iterator[np.ndarray]:
    """Ids of every text, for a model that drops white space: each distinct word is encoded once."""
    words = split_words(column)
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    whole = words.data.tobytes()
    distinct = [whole[lo:hi] for lo, hi in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    encoded = list(_encoder(model_file)(distinct))
    by_word = Ragged(np.frombuffer(b"".join(encoded), "<u4"), np.cumsum([0, *map(len, encoded)]) // 4)
    for ids, offsets in by_word.take_rows(Ragged(number, words.first), 500):
        yield from np.split(ids, offsets[1:-1])


def token_pieces(
    docs: DataFrame, model_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and ``end_id``, cut if over ``capacity``.

    A null or empty text is the end id alone. Rows may repeat and ids may be null; other columns play no part.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4")
        for rows in slices(batches, "text", 4 << 20):
            owner, pieces = [], []
            for i, ids in enumerate(token_ids(rows.column("text"), model.value)):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    owner.append(i)
                    pieces.append((piece, start, len(part), zlib.crc32(part.tobytes())))
            piece, start, length, crc = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Plan:
    """Where the pieces of each length go. A run says that pieces ``first`` to ``first + n`` of a length lie at
    ``offset`` in the sequences from ``sequence`` on."""

    def __init__(self, counts: dict[int, int], capacity: int, partners: int = 3):
        """``partners``: how many pieces may fill the gap beside another exactly; 0 leaves all to best fit."""
        self.capacity, self.sequences, self.partners = capacity, 0, partners
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(capacity + 1, dtype=np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fill_exactly()
        self._fill_best()

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), n, sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def _open(self, lengths: list[int], n: int) -> int:
        first, offset = self.sequences, 0
        for length in lengths:
            self._put(length, n, first, offset)
            offset += length
        self.sequences += n
        return first

    def _fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                found = next((c for c in self._complements(self.capacity - length) if self._times([length, *c])), None)
                if found is None:
                    break
                self._open([length, *found], self._times([length, *found]))

    def _times(self, lengths: list[int]) -> int:
        return min(int(self.left[k]) // n for k, n in Counter(lengths).items())

    def _complements(self, gap: int) -> Iterator[list[int]]:
        """Available lengths that sum to the gap: one, then two, then three of them, the longest first."""
        if gap == 0:
            yield []
            return
        if self.partners > 0 and self.left[gap]:
            yield [gap]
        if self.partners > 1:
            yield from self._pairs(gap)
        if self.partners < 3:
            return
        here = (self.left[:gap] > 0).astype(float)
        size = 1 << (2 * gap).bit_length()
        sums = np.fft.irfft(np.fft.rfft(here, size) ** 2, size)[:gap] > 0.5
        for third in np.flatnonzero((here > 0) & np.r_[False, sums[:0:-1]])[::-1].tolist():
            for pair in self._pairs(gap - third):
                if pair[0] <= third:
                    yield [third, *pair]

    def _pairs(self, gap: int) -> Iterator[list[int]]:
        here = self.left[:gap + 1] > 0
        both = np.flatnonzero(here & here[::-1])
        for a in both[2 * both >= gap].tolist():
            yield [a, gap - a]

    def _fill_best(self) -> None:
        gaps: dict[int, list[tuple[int, int]]] = {}
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                gap = min((g for g in gaps if g >= length), default=None)
                if gap is not None:
                    first, count = gaps[gap].pop()
                    taken = min(n, count)
                    if count > taken:
                        gaps[gap].append((first + taken, count - taken))
                    self._put(length, taken, first, self.capacity - gap)
                    rest = gap - length
                else:
                    each = min(n, self.capacity // length)
                    taken = n // each
                    first, rest = self._open([length] * each, taken), self.capacity - each * length
                    gap = rest
                gaps.setdefault(rest, []).append((first, taken))
                for g in [g for g in gaps if not gaps[g] or not g]:
                    del gaps[g]


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Of plans that fill gaps exactly with up to 3, 2, 1 or no pieces, the first that needs fewest sequences."""
    return min((Plan(counts, capacity, partners) for partners in (3, 2, 1, 0)), key=lambda plan: plan.sequences)


def pack(pieces: DataFrame, capacity: int = 4096, rows_per_group: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every piece lies in one sequence, without gaps from 0.

    ``pieces`` are as ``token_pieces`` returns them and should come from a written table. Pieces of one length are
    numbered in groups of about ``rows_per_group``, so a very common length is spread over many tasks.
    """
    per_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(best_plan(per_length, capacity).runs), dtype=np.int64).reshape(-1, 5)
    groups = -(-max(sum(per_length.values()), 1) // rows_per_group)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("place", F.row_number().over(order)).join(sizes, ["length", "group"]).select(
        *pieces.columns, (F.col("before") + F.col("place") - 1).alias("place"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = plan[:, 0] << 40 | plan[:, 1]
        for rows in batches:
            run = plan[np.searchsorted(starts, rows.length.to_numpy() << 40 | rows.place.to_numpy(), "right") - 1]
            yield rows.drop(columns="place").assign(
                sequence_id=run[:, 3] + rows.place.to_numpy() - run[:, 1], offset=run[:, 4])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(settle, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 4096) -> DataFrame:
    """Documents tokenized with ``word_bpe_49k.json`` of ``tokenizer_dir`` (``$TOKENIZER_DIR``) and packed."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, model_file, capacity), "token-pieces"), capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 4096 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
