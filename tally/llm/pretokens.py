"""Splitting texts for byte-level BPE, with the work done once per distinct piece.

The split pattern never joins white space to what stands before it. So a text can be cut before each run of white
space, and every piece can be split, and encoded, on its own. Most pieces of a corpus repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tally.llm.words import SPACE, column_bytes, hash_ranges

PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: White space characters of more than one byte.
_WIDE_SPACE = [c.encode() for c in "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))]


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        lengths = np.diff(self.offsets)[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        shift = np.repeat(self.offsets[rows] - offsets[:-1], lengths)
        shift += np.arange(offsets[-1])
        return Ragged(self.values[shift], offsets)

    def take_rows(self, rows: Ragged, size: int) -> Iterator[Ragged]:
        """For each row of ``rows`` the joined rows that it names, ``size`` of them at a time to save memory."""
        for at in range(0, len(rows.offsets) - 1, size):
            cuts = rows.offsets[at:at + size + 1]
            joined = self.take(rows.values[cuts[0]:cuts[-1]])
            yield Ragged(joined.values, joined.offsets[cuts - cuts[0]])


class Pretokens(NamedTuple):
    """``words`` are the distinct pre-tokens, ``pieces`` has their numbers per distinct piece, and ``texts`` the
    numbers of the pieces per text."""

    words: list[str]
    pieces: Ragged
    texts: Ragged


def split_texts(column: pa.Array) -> Pretokens:
    data, offsets = column_bytes(column)
    n = len(data)
    space = SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[_after_wide_space(data, np.flatnonzero(cut))] = False
    cut[offsets[:-1][offsets[:-1] < n]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)[:len(starts)]
    _, first, piece = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    words: dict[str, int] = {}
    # Pieces of the common form are matched in one go: where one follows another, white space parts them.
    common = space[starts[first]] & (data[ends[first] - 1] < 128) & ~space[ends[first] - 1]
    order = np.concatenate([np.flatnonzero(common), np.flatnonzero(~common)])
    inner = Ragged(data, np.append(starts, n)).take(first[common.nonzero()[0]])
    found = PATTERN.findall(inner.values.tobytes().decode())
    length = np.fromiter((len(w) if w.isascii() else len(w.encode()) for w in found), np.int64, len(found))
    counts = np.diff(np.searchsorted(np.cumsum(length), inner.offsets, side="right")).tolist()
    for i in first[~common].tolist():
        own = PATTERN.findall(data[starts[i]:ends[i]].tobytes().decode())
        found += own
        counts.append(len(own))
    numbers = np.fromiter((words.setdefault(w, len(words)) for w in found), np.int64, len(found))
    pieces = Ragged(numbers, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return Pretokens(list(words), pieces, Ragged(place[piece], np.searchsorted(starts, offsets)))


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Of these positions, those that follow a white space character of more than one byte."""
    at = at[(at > 1) & (data[at - 1] >= 128)]
    wide = np.zeros(len(at), dtype=bool)
    for character in _WIDE_SPACE:
        same = at >= len(character)
        for k, byte in enumerate(reversed(character), 1):
            same &= data[at - k] == byte
        wide |= same
    return at[wide]


class Remembered:
    """A function of many words at once that keeps the results of the first ``most`` words it meets.

    Common words turn up early, so most words are looked up, and the memory that a worker keeps between tasks stays
    small.
    """

    def __init__(self, work: Callable[[list], list], most: int = 200_000):
        self.work, self.most, self.known = work, most, {}

    def __call__(self, words: list) -> Iterator:
        known = self.known
        new = [w for w in words if w not in known]
        results = iter(self.work(new))
        out = [known[w] if w in known else next(results) for w in words]
        if len(known) < self.most:
            known.update(islice(zip(words, out), self.most))
        return iter(out)
