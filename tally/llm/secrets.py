"""Secrets in texts: fixed patterns, and strings that compress badly where secrets tend to stand.

A candidate is measured by the bytes that it adds to a zstandard frame primed with common identifiers and the text
around it. Words and names that occur nearby, or in any code, add little; random keys add nearly all they hold.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import slices
from tally.sources import read_table

#: Kinds with a fixed pattern, the group whose length counts and how long it must be. ``assign`` is matched in lower case.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
NOVEL = "novel"

#: A word that announces a secret, then within a few characters a string with letters and digits, all in lower case. Dots
#: may stand between its parts, two where a part is empty, but not at its ends.
_SENSITIVE = re.compile(
    r"(?:passphrase|password|passwd|pwd|secret|token|api[ _-]?key|private[ _-]?key|access[ _-]?key|credential|bearer"
    r"|authorization|signature)[\s\S]{0,24}?(?<![a-z0-9+/_=-])"
    r"((?!\.)(?=[a-z+/_=.-]*[0-9])(?=[0-9+/_=.-]*[a-z])(?=(?:[a-z0-9+/_=-]|\.(?=\.?[a-z0-9+/_=-])){16})"
    r"[a-z0-9+/_=-]+(?:\.{1,2}[a-z0-9+/_=-]+)*)")

#: Places that hold secrets by their form: the body of a private key block, a password inside a URL, and a signature or
#: key among the parameters of a link.
_PLACES = [
    re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}PRIVATE KEY[A-Z ]{0,10})-----\s*([^-]{16,}?)\s*-----END \1-----"),
    re.compile(r"(://)[^\s:/@]{0,100}:([^\s@/]{6,200})@"),
    re.compile(r"([?&])[\w.-]{0,40}(?:sig|signature|key|token|auth|secret|credential)=([A-Za-z0-9%+/_.~-]{16,})", re.IGNORECASE),
]

#: Every secret has one of these in or before it, in either case. Arrow searches a whole column for them in one linear pass,
#: so that only texts with one of them need the patterns above.
_HINTS = "|".join([
    "passphrase|password|passwd|pwd|secret|token|api[ _-]?key|private[ _-]?key|access[ _-]?key|credential|bearer",
    "authorization|signature", "AKIA", "[0-9a-f]{24}", "-----BEGIN", "://[^/@]*@", "[?&][^?&=]*=",
])

_PART = re.compile(r"[^.]+")

#: Names that code is full of, so that they count as known.
_IDENTIFIERS = " ".join(
    f"{a}_{b}" for a in "access api auth client config data default file get key request response secret session set "
    "test token user value".split() for b in "code data error id index key list name path secret size token type url "
    "value".split()).encode() + b" 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ example localhost"

_SPANS = "array<struct<kind: string, start: int, end: int, added_bytes: int>>"


def added_bytes(text: str, start: int, end: int, around: int = 1000) -> int:
    """Bytes that ``text[start:end]`` adds when its surroundings and common identifiers are known."""
    secret, size = text[start:end], end - start
    # Further copies of the string do not make it known. Blanks of the same length keep copies at the edges out, too.
    before = text[max(0, start - around - size):start].replace(secret, " " * size)
    after = text[end:end + around + size].replace(secret, " " * size)
    near = (before[-around:] + "\n" + after[:around]).encode()
    known = zstandard.ZstdCompressionDict(_IDENTIFIERS + near, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=False, write_content_size=False)
    return len(packer.compress(secret.encode())) - len(packer.compress(b""))


@lru_cache(10_000)
def _random_bytes(symbols: int, length: int) -> int:
    """Bytes that a random string over an alphabet of so many symbols adds."""
    text = "".join(random.Random(length).choices([chr(33 + i) for i in range(symbols)], k=length))
    return added_bytes(text, 0, length)


def _least_bytes(text: str, novelty: float) -> float:
    """Bytes that a string must add to be novel: less if its alphabet is small, as long strings are packed by symbol."""
    length = min(len(text), 4096)
    return len(text) * min(novelty, 0.9 * _random_bytes(len(set(text)), length) / length)


def _runs(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The parts between dots of a string, in runs that touch none of the ranges already taken."""
    taken, runs = [(a, b) for a, b in taken if a < end and start < b], [[]]
    for m in _PART.finditer(text, start, end):
        if all(m.end() <= a or b <= m.start() for a, b in taken):
            runs[-1].append(m.span())
        elif runs[-1]:
            runs.append([])
    return [run for run in runs if run]


def _is_novel(text: str, run: list[tuple[int, int]], novelty: float) -> bool:
    """Whether a run of parts, or one of them, is long enough for a secret and adds enough bytes."""
    ranges = [(run[0][0], run[-1][1]), *(run if len(run) > 1 else [])]
    return any(end - start >= 16 and added_bytes(text, start, end) >= _least_bytes(text[start:end], novelty)
               for start, end in ranges)


def find_secrets(text: str, novelty: float = 0.75) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, added bytes)`` by start, then kind; positions count characters, ends are exclusive.

    Pattern matches are always reported. Other strings are reported as ``novel`` if they stand after a word that
    announces a secret and add at least ``novelty`` bytes per character, or nearly what a random string over their own
    alphabet would, as a whole or in one of the parts between dots. Parts that touch a pattern match are left out. The same
    measure holds for private key blocks, passwords inside URLs and signatures in links, whatever words stand before them.
    """
    spans = []
    # Only A to Z change, so positions stay. Searching for either case of each letter takes several times as long.
    lower = text.encode().lower().decode()
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(lower if kind == "assign" else text):
            if m.end(group) - m.start(group) >= least:
                spans.append((m.start(), order, kind, m.end(), added_bytes(text, *m.span(group))))
    fixed = [(s[0], s[3]) for s in spans]
    for m in _SENSITIVE.finditer(lower):
        runs = _runs(text, *m.span(1), fixed)
        if any(_is_novel(text, run, novelty) for run in runs):
            for start, end in ((run[0][0], run[-1][1]) for run in runs):
                spans.append((start, len(PATTERNS), NOVEL, end, added_bytes(text, start, end)))
    for place in _PLACES:
        for m in place.finditer(text):
            start, end = m.span(2)
            added = added_bytes(text, start, end)
            if added >= _least_bytes(m[2], novelty) and not any(s[0] <= start and end <= s[3] for s in spans):
                spans.append((start, len(PATTERNS), NOVEL, end, added))
    return [(kind, start, end, added) for start, _, kind, end, added in sorted(spans)]


def _hinted(texts: pa.Array) -> Iterator[tuple[str | None, bool | None]]:
    """Each text, and whether it may hold secrets."""
    return zip(texts.to_pylist(), pc.match_substring_regex(texts, _HINTS, ignore_case=True).to_pylist())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("added_bytes", pa.int32())]))
    for rows in slices(batches, "text"):
        found = [[dict(zip(("kind", "start", "end", "added_bytes"), s)) for s in find_secrets(text)] if hinted else []
                 for text, hinted in _hinted(rows.column("text"))]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, kinds)], names=["doc_id", "secrets"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets)``, one row per input row: the secrets of each whole text, an empty list if none.

    A null text is empty. Rows may repeat and ids may be null; other columns play no part.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"doc_id {kind}, secrets {_SPANS}")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mark``; null stays null."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text_col):
            column = rows.column(at)
            clean = pa.array([_redact(text, mark) if hinted else text for text, hinted in _hinted(column)], column.type)
            yield rows.set_column(at, rows.schema.field(at), clean)

    return docs.mapInArrow(run, docs.schema)


def _redact(text: str, mark: str) -> str:
    parts, at = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of the pattern matches."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    spans = lambda rows: F.concat_ws(",", F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    of = lambda kind: F.filter("secrets", lambda s: s.kind == kind)
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(spans(F.filter("secrets", lambda s: s.kind != NOVEL)), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"), F.size(of(NOVEL)).cast("long").alias(f"n_{NOVEL}"))
