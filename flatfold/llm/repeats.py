"""Removal of long byte strings that occur more than once anywhere in the corpus.

Each byte covered by a string of ``length`` bytes that also starts elsewhere is removed. Suffix
arrays find these strings, but only over text that may repeat. For that, every window of ``length``
bytes names an anchor, the short string in it with the smallest hash. Equal windows have equal
anchors, so only stretches of windows around an anchor that occurs twice matter, and stretches with
the same anchor are all that must meet.

Equal stretches are counted before they are shuffled and sorted once. Where an anchor has different
surroundings, a suffix array over a shard of stretches, refined by doubling, shows with the common
prefixes of neighbours which windows occur twice. If one anchor has too many different surroundings
for a shard, its stretches are dealt over several, whose sorted windows are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.llm.storage import stored
from flatfold.llm.textbytes import RollingHash, slices

LENGTH = 200
ANCHOR = 24
#: Different stretches in a shard, about, and the most of one anchor in it.
SHARD_STRETCHES = 8_000
_HALF, _PLACE = np.uint64(32), np.uint64(0xFFFFFFFF)


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, number of windows, text, first byte in the text) of each stretch.

    A stretch is a run of neighbouring windows with the same anchor. Among equal hashes the leftmost
    anchor counts, which depends only on what a window holds.
    """
    n_windows = len(data) - length + 1
    if n_windows < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    rolling = RollingHash(data)
    hashed = rolling.of(slice(0, len(data) - anchor + 1), slice(anchor, len(data) + 1))
    least = (hashed & ~_PLACE) | np.arange(len(hashed), dtype=np.uint64)
    width, span = length - anchor + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n_windows], least[width - span :][:n_windows])
    place = (least & _PLACE).astype(np.int64)
    inside = np.ones(len(data), bool)
    for end in offsets[1:]:
        inside[max(end - length + 1, 0) : end] = False
    inside = inside[:n_windows]
    begins = inside.copy()
    begins[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    start = np.flatnonzero(begins)
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    windows = np.add.reduceat(inside, start, dtype=np.int64)
    text = np.searchsorted(offsets, start, side="right") - 1
    content = rolling.of(start, start + windows + length - 1)
    return hashed[place[start]].view(np.int64), content.view(np.int64), windows, text, start - offsets[text]


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted suffixes of the strings that end at ``ends``, one after another in ``data``.

    Suffixes are first sorted by seven bytes, then by ranks twice as far ahead each time, but only
    those whose rank isn't settled. A string's end comes before any byte; equal tails keep their order.
    """
    n = len(data)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    key = np.minimum(left, 7).astype(np.uint64)
    padded = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for step in range(7):
        key |= np.where(left > step, padded[step : step + n], 0).astype(np.uint64) << np.uint64(56 - 8 * step)
    order = np.argsort(key)
    key = key[order]
    slots, ahead = np.arange(n), 7
    rank = np.empty(n, np.int64)
    while True:
        fresh = np.ones(len(slots), bool)
        fresh[1:] = (key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))
        rank[order[slots]] = slots[first]
        settled = fresh & np.append(fresh[1:], True)
        slots = slots[~settled]
        own = order[slots]
        if not len(slots) or ahead >= left.max():
            order[slots] = own[np.argsort((rank[own].astype(np.uint64) << _HALF) | own.astype(np.uint64))]
            return order
        beyond = own + ahead
        there = left[own] > ahead
        following = np.where(there, rank[np.minimum(beyond, n - 1)] + 1, 0)
        key = (rank[own].astype(np.uint64) << _HALF) | following.astype(np.uint64)
        again = np.argsort(key)
        order[slots], key = own[again], key[again]
        ahead *= 2


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(prefix, before): for each suffix, the bytes it shares with the one sorted before it, and that one.

    A suffix inherits its prefix, less one byte, from the suffix one byte longer if the same byte
    stands before it and before its neighbour. Only the others are compared byte by byte.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    opens = np.zeros(n + 1, bool)
    opens[0], opens[ends] = True, True
    here = np.arange(n)
    inherits = (before > 0) & ~opens[:n] & ~opens[np.maximum(before, 0)] & (data[here - 1] == data[before - 1])
    inherits[1:] &= before[1:] == before[:-1] + 1
    fresh = np.flatnonzero(~inherits)
    prefix, open_ = np.zeros(n, np.int64), fresh[before[fresh] >= 0]
    while len(open_):
        mine, other = open_ + prefix[open_], before[open_] + prefix[open_]
        alive = (prefix[open_] < np.minimum(left[open_], left[before[open_]]))
        alive &= data[np.minimum(mine, n - 1)] == data[np.minimum(other, n - 1)]
        open_ = open_[alive]
        prefix[open_] += 1
    source = np.maximum.accumulate(np.where(inherits, 0, here))
    return prefix[source] - (here - source), before


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


_SPANS = "array<struct<start: long, end: long>>"


def _repeated_in_shards(stretches: DataFrame, length: int) -> DataFrame:
    """(key, spans) of the single stretches in rows (shard, key, start, copies, bytes)."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        ends = np.cumsum(rows["bytes"].map(len).to_numpy())
        prefix, before = common_prefixes(data, ends, suffix_array(data, ends))
        twice = prefix >= length
        repeated = twice.copy()
        repeated[before[twice]] = True
        first, last = _runs(repeated)
        owner = np.searchsorted(ends, first, side="right")
        shift = rows["start"].to_numpy()[owner] - np.concatenate([[0], ends])[owner]
        found = pd.DataFrame({"key": rows["key"].to_numpy()[owner], "start": first + shift, "end": last + shift + length - 1})
        return found[rows["copies"].to_numpy()[owner] == 1]

    return stretches.groupBy("shard").applyInPandas(search, "key long, start long, end long")


def _repeated_across_shards(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors dealt over ``parts`` shards: windows that occur in two of them.

    Each shard sorts the hashes of its windows and cuts them into as many ranges as there are parts.
    A range of all parts then meets in one task, where each part is searched in the others.
    """

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (anchor, part, parts), own in rows.groupby(["anchor", "part", "parts"]):
            hashed, keys, places = [], [], []
            for key, start, data in zip(own["key"], own["start"], own["bytes"]):
                n = len(data) - length + 1
                hashed.append(RollingHash(np.frombuffer(data, np.uint8)).of(slice(0, n), slice(length, length + n)))
                keys.append(np.full(n, key))
                places.append(start + np.arange(n))
            hashes, keys, places = map(np.concatenate, (hashed, keys, places))
            order = np.argsort(hashes)
            edges = np.array([(number << 64) // int(parts) for number in range(1, parts)], np.uint64)
            for number, chosen in enumerate(np.split(order, np.searchsorted(hashes[order], edges))):
                found.append((anchor, number, hashes[chosen].view(np.int64), keys[chosen], places[chosen]))
        return pd.DataFrame(found, columns=["anchor", "range", "hashes", "keys", "places"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.asarray(hashes, np.int64).view(np.uint64) for hashes in rows["hashes"]]
        found = []
        for k, (mine, keys, places) in enumerate(zip(lists, rows["keys"], rows["places"])):
            hit = np.zeros(len(mine), bool)
            for other in lists[:k] + lists[k + 1 :]:
                if len(other):
                    hit |= other[np.minimum(np.searchsorted(other, mine), len(other) - 1)] == mine
            found.append(pd.DataFrame({"key": keys[hit], "start": places[hit], "end": places[hit] + length}))
        return pd.concat(found)

    kept = "anchor long, range long, hashes array<long>, keys array<long>, places array<long>"
    ranges = stretches.where("parts > 1").groupBy("shard").applyInPandas(sort, kept)
    return ranges.groupBy("anchor", "range").applyInPandas(merge, "key long, start long, end long")


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """(key, spans) for the rows (key, text) with a string that starts elsewhere too; spans may overlap."""
    anchor = min(ANCHOR, length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                anchors, content, windows, text, start = anchored_stretches(data, offsets, length, anchor)
                columns = [pa.array(anchors), pa.array(content), pa.array(windows), batch.column(0).take(pa.array(first + text)), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "windows", "key", "start"])

    found = docs.select("key", "text").mapInArrow(find, "anchor long, content long, windows long, key long, start long")
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor")
    occurrences = stored(found.join(twice, "anchor", "left_semi"), "stretches")
    contents = stored(
        occurrences.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.first("windows").alias("windows"), F.min(F.struct("key", "start")).alias("at")
        ),
        "different-stretches",
    )

    surroundings = contents.groupBy("anchor").count().where("count > 1")
    parts = F.ceil(F.col("count") / shard_stretches)
    part = F.pmod("content", F.col("parts"))
    n_shards = max(1, -(-contents.count() // shard_stretches))
    to_sort = contents.join(surroundings.select("anchor", parts.alias("parts")), "anchor").select(
        "at.key",
        F.struct("anchor", part.alias("part"), "parts", "copies", "at.start", (F.col("windows") + length - 1).alias("n")).alias("own"),
    )

    def cut(own):
        data = F.substring(F.col("text").cast("binary"), own["start"].cast("int") + 1, own["n"].cast("int"))
        return F.struct(own.alias("own"), data.alias("bytes"))

    by_text = to_sort.groupBy("key").agg(F.collect_list("own").alias("own"))
    cuts = by_text.join(docs.select("key", "text"), "key").select("key", F.explode(F.transform("own", cut)).alias("cut"))
    shard = F.pmod(F.xxhash64("cut.own.anchor", "cut.own.part"), F.lit(n_shards))
    shards = stored(cuts.select("key", "cut.own.*", "cut.bytes", shard.alias("shard")), "shards")

    whole = occurrences.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    spans = whole.select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    spans = spans.unionByName(_repeated_in_shards(shards, length)).unionByName(_repeated_across_shards(shards, length))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) without its repeated bytes.

    Returns doc_id, n_bytes of the UTF-8 text, ``removed`` (the maximal removed stretches as start
    and end in bytes, in order), and ``kept``, the other bytes joined. They may end within a
    character, so they aren't a string. Strings are judged on the input, so the first copy goes too,
    and matches never span two documents. A null text is empty; equal rows are copies of each other.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(rows.select("key", "text"), length, shard_stretches)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            lists = batch.column(2)
            for row, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode("utf-8")
                own, parts, at = [], [], 0
                if lists[row].is_valid:
                    values = lists[row].values
                    starts, ends = (values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    opens = np.append(True, starts[1:] > ends[:-1])
                    own = list(zip(starts[opens].tolist(), ends[np.append(opens[1:], True)].tolist()))
                for start, end in own:
                    parts.append(data[at:start])
                    at = end
                sizes.append(len(data))
                removed.append([{"start": start, "end": end} for start, end in own])
                kept.append(b"".join([*parts, data[at:]]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    joined = rows.join(spans, "key", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(cut, f"doc_id long, n_bytes long, removed {_SPANS}, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat in strings of 200 bytes, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
