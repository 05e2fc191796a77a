"""Token counts of texts, by merging all pre-tokens of a block in step.

The distinct pre-tokens of a block are held as one ragged array of symbols. In each step every pre-token merges
its own lowest-ranked pair; those without a pair left are done, and their length is their token count.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.pretokens import Remembered, split_texts
from tally.llm.words import column_bytes, slices
from tally.sources import read_table

_NONE = np.int64(1 << 40)


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary: its own, or one from 256 up."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class StepMerges:
    """The merges of a byte-level BPE model file of the ``tokenizers`` library."""

    def __init__(self, model_file: bytes):
        content = json.loads(model_file)
        vocabulary = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.special = [t["content"] for t in content["added_tokens"]]
        self.bytes = np.array([vocabulary[c] for _, c in sorted(_byte_characters().items())], dtype=np.int64)
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.ranks], made

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def count(self, words: list[bytes]) -> list[int]:
        """How many symbols of each word survive all merges."""
        if not words:
            return []
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        out = lengths.copy()
        symbols = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        while len(symbols) > 1:
            ranks = np.full(len(symbols), _NONE)
            same = word[1:] == word[:-1]
            ranks[:-1][same] = self.rank(symbols[:-1][same], symbols[1:][same])
            starts = np.flatnonzero(np.r_[True, ~same])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            hit = (ranks == lowest) & (lowest < _NONE)
            at = np.flatnonzero(hit)
            follows = np.r_[False, at[1:] == at[:-1] + 1]
            if follows.any():
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            np.subtract.at(out, word[at], 1)
            keep = lowest < _NONE
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        return out.tolist()


@lru_cache(maxsize=1)
def _counter(model_file: bytes) -> tuple[Remembered, list[str]]:
    merges = StepMerges(model_file)
    return Remembered(lambda words: merges.count([w.encode() for w in words])), merges.special


def count_column(column: pa.Array, model_file: bytes) -> np.ndarray:
    """The number of tokens of every text of a column."""
    counter, special = _counter(model_file)
    if any(pc.any(pc.match_substring(column, token)).as_py() for token in special):
        return _count_around(column, special, model_file)
    split = split_texts(column)
    by_word = np.fromiter(counter(split.words), np.int64, len(split.words))
    by_piece = _sums(by_word[split.pieces.values], split.pieces.offsets)
    return _sums(by_piece[split.texts.values], split.texts.offsets)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _count_around(column: pa.Array, special: list[str], model_file: bytes) -> np.ndarray:
    """Counts where special tokens stand in the texts: one for each, and those of the parts between them."""
    pattern = re.compile("|".join(map(re.escape, special)))
    parts = [pattern.split(text or "") for text in column.to_pylist()]
    flat = pa.array([p for cut in parts for p in cut], pa.large_string())
    sizes = np.array([len(cut) for cut in parts])
    return _sums(count_column(flat, model_file), np.concatenate([[0], np.cumsum(sizes)])) + sizes - 1


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per input row, over whole texts.

    A special token written out in a text counts as one token, as the library has it; none is added. A null or
    empty text has no tokens. Rows may repeat and ids may be null; other columns play no part.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", 16 << 20):
            column = rows.column("text")
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(column_bytes(column)[1])),
                 pa.array(count_column(column, model.value))],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024,
) -> DataFrame:
    """Bytes and tokens of every document, marking those with more than ``limit`` tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is ``$TOKENIZER_DIR``.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_table(spark, tables_dir, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
