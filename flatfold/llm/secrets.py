"""Secrets in texts: passwords and tokens in assignments, access keys, long hex strings, service tokens.

One Aho-Corasick pass over a text finds the keywords that a secret must contain. Anchored regular
expressions then run only where a keyword was found. Hex strings have no keyword; a sample of every
sixth byte shows where a long enough run may lie. Service tokens that embed a checksum count only
if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "service")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
#: A prefix, thirty random letters or digits, and six that are the base-62 CRC-32 of the thirty.
_SERVICE = re.compile(rb"(?:ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_LEAST_VALUE, _LEAST_ACCESS, _LEAST_HEX = 6, 20, 24

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "service": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_STRIDE = 6
_IS_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for keyword in keywords:
            found.add_word(keyword, (kind, len(keyword)))
    found.make_automaton()
    return found


def checksum62(random: bytes) -> str:
    """The six base-62 digits of the CRC-32 that a service token carries after its random part."""
    value, digits = zlib.crc32(random), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _match(kind: str, data: bytes, at: int) -> tuple[int, bool]:
    """Where a match of ``kind`` that starts at ``at`` ends (``at`` if none does), and whether it counts."""
    if kind == "assign":
        found = _ASSIGN.match(data, at)
        return (found.end(), len(found[2]) >= _LEAST_VALUE) if found else (at, False)
    if kind == "access":
        found = _ACCESS.match(data, at)
        return (found.end(), found.end() - at >= _LEAST_ACCESS) if found else (at, False)
    found = _SERVICE.match(data, at)
    return (found.end(), checksum62(found[1]) == found[2].decode()) if found else (at, False)


def _hex_runs(data: bytes) -> Iterator[tuple[int, int]]:
    """Maximal runs of at least 24 hex digits. Each has four neighbouring hex digits in the sample."""
    if len(data) < _LEAST_HEX:
        return
    sampled = _IS_HEX[np.frombuffer(data, np.uint8)[::_STRIDE]]
    end = 0
    for k in np.flatnonzero(sampled[:-3] & sampled[1:-2] & sampled[2:-1] & sampled[3:]).tolist():
        at = k * _STRIDE
        if at < end:
            continue
        end = _HEX.match(data, at).end()
        start = at
        while start and _IS_HEX[data[start - 1]]:
            start -= 1
        if end - start >= _LEAST_HEX:
            yield start, end


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start and then in the order of ``KINDS``.

    Within a kind, matches are the leftmost ones that don't overlap; a match that is too short, or
    has a wrong checksum, is dropped but still takes its place. Null has none.
    """
    if not text:
        return []
    data = text.encode("utf-8", "replace")
    taken = dict.fromkeys(KINDS, 0)
    spans = [(start, end, "hex") for start, end in _hex_runs(data)]
    # One character per byte, so that places are those of the bytes.
    for last, (kind, length) in _automaton().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start >= taken[kind]:
            end, counts = _match(kind, data, start)
            taken[kind] = max(taken[kind], end)
            if counts:
                spans.append((start, end, kind))
    if spans and len(data) != len(text):
        edges = sorted({edge for start, end, _ in spans for edge in (start, end)})
        points, seen, at = {}, 0, 0
        for edge in edges:
            seen += len(data[at:edge].decode("utf-8"))
            points[edge], at = seen, edge
        spans = [(points[start], points[end], kind) for start, end, kind in spans]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """``text`` with each stretch of secrets replaced by its first one's kind in brackets."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, end, kind), and ``redacted``, the text without them.

    Columns of these names are replaced. A null text has no secrets and stays null.
    """
    rows = docs.drop("secrets", "redacted")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    place = rows.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() for value in batch.column(place)]
            spans = [find_secrets(value) for value in texts]
            found = pa.array([[dict(zip(("start", "end", "kind"), span)) for span in own] for own in spans], kind)
            redacted = pa.array(map(_redact, texts, spans), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, redacted], names=[*batch.schema.names, "secrets", "redacted"])

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])
    added = [T.StructField("secrets", T.ArrayType(span)), T.StructField("redacted", T.StringType())]
    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, *added]))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets taken out of their texts and ``n_chars`` brought up to date."""
    found = scan(docs.toDF(*(f"own_{name}" for name in docs.columns)), "own_text")
    changed = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("secrets") > 0, length).otherwise(F.col("own_n_chars"))
    return found.select(*(changed.get(name, F.col(f"own_{name}")).alias(name) for name in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of those, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("secrets", lambda span: span["kind"].isin(*BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count_of(kind):
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(docs).select("doc_id", *map(count_of, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
