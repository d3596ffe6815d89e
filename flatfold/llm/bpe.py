"""Byte-level BPE encoding and decoding of whole texts, cut where no token can reach across.

A pair of bytes that stands together in no token of the vocabulary marks a certain cut: no merge can
ever join its two sides. Texts are therefore cut at all such pairs, besides the places where the
vocabulary's own pattern splits words, numbers, signs and white space. The short fragments are encoded
independently, each different one once, and their ids are concatenated. A long run without white space
costs no more than its fragments.

The vocabulary is a ``tokenizers`` file, read from the folder that ``TOKENIZER_DIR`` names in every
Python process unless another one is given. Ids equal those of that library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from flatfold.llm.textbytes import slices

VOCABULARY = "byte_bpe_50k.json"
#: Fragments are remembered up to this many bytes, counting each one's overhead; then memory is freed.
REMEMBERED_BYTES = 64 << 20
OVERHEAD = 150

_SPACE, _LETTER, _NUMBER, _SIGN = 1, 2, 3, 4
_NEVER = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}


class Fragments(dict):
    """Numbers for different byte strings in the order of their first use; ``fresh`` holds the latest ones."""

    def __init__(self) -> None:
        self.fresh: list[bytes] = []

    def __missing__(self, fragment: bytes) -> int:
        self[fragment] = number = len(self)
        self.fresh.append(fragment)
        return number


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[i], start[i] + 1, ... of every range, one range after the other."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def different_pieces(data: bytes, edges: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The different ones among the pieces between ``edges``, and the place of each piece among them.

    Most pieces of a text occur many times, and Python objects are only made for the different ones.
    """
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
    _, ends, joined = pieces.dictionary.buffers()
    ends, joined = np.frombuffer(ends, np.int64)[: len(pieces.dictionary) + 1].tolist(), joined.to_pybytes()
    return [joined[start:end] for start, end in zip(ends, ends[1:])], pieces.indices.to_numpy()


class Vocabulary:
    """The merges of one vocabulary file, its certain cuts, and the fragments encoded so far."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = byte_characters()
        ids = content["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        spelled = {number: bytes(byte_of[c] for c in token) for token, number in ids.items()}
        spelled |= {number: token for token, number in self.special.items()}
        self.size = max(spelled) + 1
        tokens = [spelled.get(number, b"") for number in range(self.size)]
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

        self.cuts = np.ones((256, 256), bool)
        for number in ids.values():
            token = np.frombuffer(spelled[number], np.uint8)
            self.cuts[token[:-1], token[1:]] = False

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        keys = np.array([ids[one] * self.size + ids[other] for one, other in merges])
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[one + other] for one, other in merges], np.int32)
        self.byte_ids = np.zeros(256, np.int32)
        for character, byte in byte_of.items():
            self.byte_ids[byte] = ids[character]
        self.kinds = np.zeros(0x110000, np.int8)
        self._forget()

    def _forget(self) -> None:
        self.known = Fragments()
        self.known.update({token: number for number, token in enumerate(self.special)})
        self.pool = np.array(list(self.special.values()), np.int32)
        self.pool_lengths = np.ones(len(self.special), np.int64)
        self.remembered = 0

    def encode(self, data: np.ndarray, offsets: np.ndarray, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts in one byte array, and where each text's ids start, with their end.

        With ``special``, strings such as ``<|endoftext|>`` become their one id; else they are plain text.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if self.remembered > REMEMBERED_BYTES:
            self._forget()
        raw = data.tobytes()
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        found = self._special_places(raw, offsets) if special else []
        for start, end in found:
            first[[start, end]] = True
        begins = self._splits(data, first[:-1])
        begins[1:] |= self.cuts[data[:-1], data[1:]]
        for start, end in found:
            begins[start + 1 : end] = False

        bounds = np.flatnonzero(begins)
        different, places = different_pieces(raw, np.append(bounds, len(raw)))
        numbers = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))[places]
        if self.known.fresh:
            self._learn(self.known.fresh)
            self.known.fresh = []
        lengths = self.pool_lengths[numbers]
        ids = self.pool[ranges((np.cumsum(self.pool_lengths) - self.pool_lengths)[numbers], lengths)]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return ids, upto[np.searchsorted(bounds, offsets)]

    def _special_places(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        found = []
        for token in self.special:
            start = raw.find(token)
            while start >= 0:
                end = start + len(token)
                inside = offsets[np.searchsorted(offsets, start, side="right")] >= end
                if inside:
                    found.append((start, end))
                start = raw.find(token, end if inside else start + 1)
        return found

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """White space, letter, number or sign for each code point, as the library's own patterns see them."""
        kinds = self.kinds[points]
        if not kinds.all():
            fresh = np.unique(points[kinds == 0])
            self.kinds[fresh] = _SIGN
            text = "".join(map(chr, fresh.tolist()))
            for kind, others in ((_SPACE, r"\S"), (_LETTER, r"\P{L}"), (_NUMBER, r"\P{N}")):
                own = normalizers.Replace(Regex(others), "").normalize_str(text)
                self.kinds[[ord(character) for character in own]] = kind
            kinds = self.kinds[points]
        return kinds

    def _splits(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The bytes at which a word, number, run of signs or white space begins.

        One space goes with what follows it. Of a longer run of white space before something else, the
        last character stands apart. The endings 's, 't, 'm, 'd, 're, 've and 'll stand apart too.
        """
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
        kind = self._kinds_of(points)
        opens = first[lead]
        begins = np.ones(len(lead), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | opens[1:]
        last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~opens[1:])
        begins[last] = True
        begins[last[points[last] == 32] + 1] = False

        mark = np.flatnonzero(begins & (points == 39))
        after = np.zeros((2, len(mark)), np.int32)
        for step in (0, 1):
            there = mark + step + 1 < len(points)
            there[there] = ~opens[mark[there] + step + 1]
            after[step, there] = points[mark[there] + step + 1]
        after[1, after[0] == 0] = 0
        short = np.isin(after[0], [ord(c) for c in "stmd"])
        long = np.isin(after[0] * 128 + np.minimum(after[1], 127), [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
        for ends, size in ((mark[short], 2), (mark[long], 3)):
            begins[ends + 1] = False
            begins[(ends + size)[ends + size < len(begins)]] = True
        found = np.zeros(len(data), bool)
        found[lead[begins]] = True
        return found

    def _learn(self, fragments: list[bytes]) -> None:
        """Merges the bytes of new fragments, all at once: in each round, every fragment's earliest merge."""
        lengths = np.array([len(fragment) for fragment in fragments])
        symbols = self.byte_ids[np.frombuffer(b"".join(fragments), np.uint8)]
        owner = np.repeat(np.arange(len(fragments)), lengths)
        rank = np.full(len(symbols), _NEVER, np.int32)
        changed = np.arange(len(symbols) - 1)
        done_symbols, done_owner = [], []
        while len(symbols):
            rank[changed] = self._rank(symbols, owner, changed)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            gone = best == _NEVER
            done_symbols.append(symbols[gone])
            done_owner.append(owner[gone])
            # In a run such as aaaa, the merges overlap; every other one takes place.
            at = np.flatnonzero((rank == best) & ~gone)
            opening = np.diff(at, prepend=-2) > 1
            at = at[(at - np.maximum.accumulate(np.where(opening, at, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            gone[at + 1] = True
            # Only the pairs on both sides of a merged one have another rank now.
            at = (np.cumsum(~gone) - 1)[at]
            symbols, owner, rank = symbols[~gone], owner[~gone], rank[~gone]
            changed = np.concatenate([at, at[at > 0] - 1])
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        self.pool = np.concatenate([self.pool, symbols[np.argsort(owner, kind="stable")]])
        self.pool_lengths = np.concatenate([self.pool_lengths, np.bincount(owner, minlength=len(fragments))])
        self.remembered += int(lengths.sum()) + OVERHEAD * len(fragments)

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the merges of the symbols at these places with the next ones."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at].astype(np.int64) * self.size + symbols[after]
        place = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        possible = (self.merge_keys[place] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(possible, self.merge_ranks[place], _NEVER)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after the other."""
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=2)
def vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary, loaded once in each Python process."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text). A null or empty text has no ids; repeated rows stay."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(tokenizer_folder)
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                ids, starts = own.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([batch.column(0).slice(first, len(lists)), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, which the ids spell. Bytes that are no valid text become U+FFFD; null has no text."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(tokenizer_folder)
        for batch in batches:
            ids = batch.column(1)
            texts = [own.spell(one.values.to_numpy()).tobytes().decode(errors="replace") if one.is_valid else None for one in ids]
            yield pa.record_batch([batch.column(0), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(make, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document takes, with digests of its ids and of the text that they decode to."""
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
