"""Packing documents into training sequences of nearly equal, nearly full length.

Each document is encoded, closed with an end token and cut: whole sequences first, then pieces of
the rest. The pieces of many documents are shared out by multiway differencing: they are sorted
and dealt into partial partitions with one piece for each window; the two partitions with the
widest imbalance are merged so that the fullest window of one meets the emptiest of the other,
until one partition is left. If a window then exceeds the capacity, the number of windows rises.

A task packs what it reads, so nothing is shuffled and a task that runs again packs alike.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.llm.bpe import vocabulary
from flatfold.llm.textbytes import slices

CAPACITY = 2048
END_TOKEN = 1
#: The part of a document that fills no whole sequence is cut into pieces of at most this length.
PIECE = 512
#: Pieces are shared out once they fill this many windows.
WINDOWS_AT_ONCE = 512

_PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def share_out(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Places of the pieces of each window (a row each, -1 for none), with nearly equal total lengths."""
    rounds = -(-len(lengths) // windows)
    places = np.full(rounds * windows, -1)
    places[: len(lengths)] = np.argsort(-lengths, kind="stable")
    sizes = np.append(lengths, 0)[places]
    ties = count()
    partial = []
    for k in range(rounds):
        own = slice(k * windows, (k + 1) * windows)
        partial.append((sizes[own][-1] - sizes[own][0], next(ties), sizes[own], places[own, None]))
    heapq.heapify(partial)
    while len(partial) > 1:
        _, _, sums, members = heapq.heappop(partial)
        _, _, more, others = heapq.heappop(partial)
        sums, members = sums + more[::-1], np.hstack([members, others[::-1]])
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order], members[order]
        heapq.heappush(partial, (sums[-1] - sums[0], next(ties), sums, members))
    return partial[0][3]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """``share_out`` over as few windows as keep every total within ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        members = share_out(lengths, windows)
        if np.append(lengths, 0)[members].sum(axis=1).max() <= capacity:
            return members
        windows += 1 + windows // 256


def pack(docs: DataFrame, capacity: int = CAPACITY, piece: int = PIECE, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per piece of the documents (doc_id, text).

    Returns doc_id, start (place of the piece in the document's ids), ids (little-endian unsigned
    32-bit numbers), doc_tokens (length of the document with its end token), sequence_id, and
    offset in the sequence. Every id is in one piece; offsets of a sequence leave no gap. A null or
    empty text is its end token alone; rows that repeat an id are packed as often as they occur.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(tokenizer_folder)
        sequence = count(TaskContext.get().partitionId() << 40)
        loose: list[tuple] = []
        loose_tokens = 0

        def encoded(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, data, offsets in slices(texts):
                ids, starts = own.encode(data, offsets)
                for start, end in zip(starts[:-1], starts[1:]):
                    yield np.append(ids[start:end], END_TOKEN).astype("<u4")

        def shared_out() -> Iterator[tuple]:
            members = fill_windows(np.array([len(ids) for _, _, ids, _ in loose]), capacity)
            for window in members:
                number, offset = next(sequence), 0
                for place in window[window >= 0]:
                    doc_id, start, ids, total = loose[place]
                    yield doc_id, start, ids, total, number, offset
                    offset += len(ids)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            doc_id, start, ids, total, number, offset = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = (doc_id, start, [x.tobytes() for x in ids], total, number, offset)
            names = [field.split()[0] for field in _PIECES.split(", ")]
            return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

        ready: list[tuple] = []
        ready_tokens = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1))):
                full = len(ids) - len(ids) % capacity
                ready += [(doc_id, at, ids[at : at + capacity], len(ids), next(sequence), 0) for at in range(0, full, capacity)]
                loose += [(doc_id, at, ids[at : at + piece], len(ids)) for at in range(full, len(ids), piece)]
                loose_tokens += len(ids) - full
                ready_tokens += full
                if loose_tokens >= capacity * WINDOWS_AT_ONCE:
                    ready += shared_out()
                    ready_tokens += loose_tokens
                    loose, loose_tokens = [], 0
                if ready_tokens >= capacity * WINDOWS_AT_ONCE:
                    yield table(ready)
                    ready, ready_tokens = [], 0
        if loose:
            ready += shared_out()
        if ready:
            yield table(ready)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, _PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
