"""Byte-level BPE encoding and decoding by replaying the merges over a whole block of the corpus.

All distinct pre-tokens of a block lie in one array of symbols, linked to their neighbours. An index from rank to
the positions of its token pairs is worked off in rank order; a merge updates only the pairs it touches.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.pretokens import Ragged, Remembered, split_texts
from tally.llm.words import slices
from tally.sources import read_table

_NONE = np.int64(1 << 40)


class Merges:
    """The ranks of a vocabulary file, ready for replay. A token's id is its rank."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        joined = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joined[left << 32 | right] = rank
        self.keys = np.array(sorted(joined), dtype=np.int64)
        self.merged = np.array([joined[k] for k in self.keys.tolist()] or [0], dtype=np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms, or ``_NONE``."""
        if not len(self.keys):
            return np.full(len(left), _NONE)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as packed 32-bit integers."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n, ends = len(data), np.cumsum([len(w) for w in words])
        symbols = self.bytes[data]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = n
        before[ends[:-1]] = -1
        pair = np.full(n + 1, _NONE)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(at: np.ndarray) -> np.ndarray:
            """Look up the pairs that start at these positions and file them under their rank."""
            at = at[after[at] < n]
            found = self.join(symbols[at], symbols[after[at]])
            pair[at] = found
            at, found = at[found < _NONE], found[found < _NONE]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, lo, hi in zip(found[np.r_[0, cuts]].tolist() if len(found) else [], [0, *cuts.tolist()],
                                    [*cuts.tolist(), len(at)]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(at[lo:hi])
            return at[found < rank_now]

        rank_now, odd = -1, []
        note(np.arange(n))
        while waiting:
            rank_now = heapq.heappop(waiting)
            filed = index.pop(rank_now)
            at = filed[0] if len(filed) == 1 else np.sort(np.concatenate(filed))
            at = at[pair[at] == rank_now]
            if not len(at):
                continue
            at = _without_overlaps(at, after)
            gone = after[at]
            beyond = after[gone]
            symbols[at], symbols[gone], pair[gone], pair[at] = rank_now, -1, _NONE, _NONE
            after[at] = beyond
            inner = beyond < n
            before[beyond[inner]] = at[inner]
            left = before[at]
            apart = left >= 0
            apart[1:] &= left[1:] != at[:-1]
            early = note(np.concatenate([left[apart], at]))
            if len(early):
                odd.append(early)
        alive = symbols >= 0
        lengths = np.add.reduceat(alive, np.r_[0, ends[:-1]])
        packed = symbols[alive].astype("<i4").tobytes()
        stops = np.cumsum(lengths) * 4
        out = [packed[lo:hi] for lo, hi in zip([0, *stops[:-1].tolist()], stops.tolist())]
        # A merge that opens a pair of lower rank must come before further merges of its own rank in that word.
        for i in np.unique(np.searchsorted(ends, np.concatenate(odd), side="right")) if odd else []:
            out[i] = np.array(self.encode_alone(words[i]), dtype="<i4").tobytes()
        return out

    def encode_alone(self, word: bytes) -> list[int]:
        """One merge at a time: the lowest rank first, and of equal ones the leftmost."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, _NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NONE:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol, every second one, from the left."""
    follows = np.r_[False, after[at[:-1]] == at[1:]]
    if not follows.any():
        return at
    order = np.arange(len(at))
    return at[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> Remembered:
    merges = Merges(rank_lines)
    return Remembered(lambda words: merges.encode([w.encode() for w in words]))


@lru_cache(maxsize=1)
def _tokens(rank_lines: bytes) -> dict[int, bytes]:
    return Merges(rank_lines).tokens


def encode_column(column: pa.Array, rank_lines: bytes, rows: int = 500) -> Iterator[Ragged]:
    """The token ids of every text of a column, ``rows`` texts at a time."""
    split = split_texts(column)
    encoded = list(_encoder(rank_lines)(split.words))
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    by_piece = Ragged(np.frombuffer(b"".join(encoded), dtype="<i4"), offsets).take(split.pieces.values)
    pieces = Ragged(by_piece.values, by_piece.offsets[split.pieces.offsets])
    yield from pieces.take_rows(split.texts, rows)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``, one row per input row: the token ids of each whole text, without special tokens.

    ``ranks_file`` holds a base64 token and its rank per line and is read once, where the query is planned. A
    null or empty text has no ids. Rows may repeat and ids may be null; other columns play no part.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", 16 << 20):
            at = 0
            for ids, offsets in encode_column(rows.column("text"), ranks.value):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").slice(at, len(lists)), lists], names=["doc_id", "ids"])
                at += len(lists)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """The input with ``out_col`` added: the bytes that the token ids stand for, null where the ids are null."""
    with open(ranks_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks.value).__getitem__
        for rows in batches:
            ids = rows.column(rows.schema.get_field_index(ids_col))
            values, cuts = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
            joined = [b"".join(map(token, values[lo:hi].tolist())) for lo, hi in zip(cuts[:-1], cuts[1:])]
            decoded = pa.array(joined, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], names=[*rows.schema.names, out_col])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, `{out_col}` binary")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document, and of the bytes decoded from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default it is ``$TOKENIZER_DIR``.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(read_table(spark, tables_dir, "documents"), ranks_file)
    digested = encoded.withColumns({
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256),
    })
    return decode(digested, ranks_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
