"""How two tokenizers cut the same text: groups of tokens with common ends, and which ids stand for each other.

Every token points to the token farthest to the right that it overlaps. Successor doubling, for all
tokens of many texts at once, leads each one to the last token of its connected component, which names
the group. So two tokens are in one group exactly if no common end of both tokenizations parts them.

Tokenizer A is a byte-level vocabulary of the ``tokenizers`` library, B a ``sentencepiece`` model, which
sets a space before the text. Both are applied to that form, so their bytes can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.llm.bpe import ranges, vocabulary
from flatfold.llm.storage import stored
from flatfold.llm.textbytes import slices

PIECES = "piece_bpe_32k.model"
#: The most frequent links are looked up in each task, at most this many; all others are joined.
FREQUENT = 1 << 16
#: Texts are aligned together up to this many bytes, which keeps the arrays of all their tokens small.
SLICE_BYTES = 1 << 18
#: Texts and lists of links pass between Spark and Python in batches of about this size.
BATCH_BYTES = 1 << 22

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


class Pieces:
    """A sentencepiece model with the bytes of each piece."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        spelled = [self._spelled(number) for number in range(self.size)]
        self.lengths = np.array([len(piece) for piece in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def _spelled(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids = self.model.encode(texts, num_threads=1)
        counts = np.array([len(own) for own in ids], np.int64)
        return np.concatenate([np.array(own, np.int64) for own in ids]), counts

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])]


def few_links(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose last column, of lists, holds about ``most`` values; a longer list stays whole."""
    for batch in batches:
        ends = np.cumsum(batch.column(batch.num_columns - 1).value_lengths().fill_null(0).to_numpy())
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


@lru_cache(maxsize=2)
def pieces(folder: str | None = None) -> Pieces:
    """The model, loaded once in each Python process."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES))


def last_tokens(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A, then of B, the token of A that ends its group, given lengths of tokens over the same bytes."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    farthest_b = np.searchsorted(b_ends - b_lengths, a_ends) - 1
    farthest_a = np.searchsorted(a_ends - a_lengths, b_ends) - 1
    own = np.arange(len(a_ends))
    # Where both end together, the token of A is the last one and points to itself.
    following = np.concatenate([np.where(b_ends[farthest_b] > a_ends, farthest_b + len(a_ends), own), farthest_a])
    while True:
        further = following[following]
        if np.array_equal(further, following):
            return following[: len(own)], following[len(own) :]
        following = further


def _decimals(most: int) -> np.ndarray:
    """For each number below ``most``, a byte left free for a separator and its digits, zero bytes in front."""
    places = 10 ** np.arange(len(str(most)) - 1, -1, -1)
    number = np.arange(most)[:, None]
    digits = np.where((number >= places) | (places == 1), number // places % 10 + 48, 0)
    return np.hstack([np.zeros((most, 1)), digits]).astype(np.uint8)


def _same_bytes(data: np.ndarray, offsets: np.ndarray, spelled: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which non-empty texts are spelled exactly by the pieces, of which each text has ``lengths`` bytes."""
    size = np.diff(offsets)
    same = (size == lengths) & (size > 0)
    rows = np.flatnonzero(same)
    one = data[ranges(offsets[rows], size[rows])]
    other = spelled[ranges((np.cumsum(lengths) - lengths)[rows], size[rows])]
    same[np.repeat(rows, size[rows])[one != other]] = False
    return same


def align(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its tokens under A and B, aligned.

    Returns doc_id, n_a, n_b, n_groups, groups (ids such as ``a1,a2|b1;a3|b2,b3``, one group after the
    other), and links (a number ``a * pieces of B + b`` for each two tokens that end together). Special
    strings in a text are plain text. A null or empty text has no tokens, nor has one that B spells
    otherwise, because its model rewrites some characters. Repeated rows are aligned each.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, other = vocabulary(tokenizer_folder), pieces(tokenizer_folder)
        decimals = _decimals(max(own.size, other.size))
        for batch in batches:
            for first, data, offsets in slices(batch.column(1), SLICE_BYTES):
                n = len(offsets) - 1
                texts = [data[start:end].tobytes().decode() for start, end in zip(offsets[:-1], offsets[1:])]
                filled = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][filled], ord(" "))
                offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
                a_ids, a_starts = own.encode(data, offsets, special=False)
                b_ids, b_counts = other.encode(texts)
                b_rows = np.repeat(np.arange(n), b_counts)
                b_bytes = np.bincount(b_rows, other.lengths[b_ids], n).astype(np.int64)
                good = _same_bytes(data, offsets, other.spell(b_ids), b_bytes)
                a_rows = np.repeat(np.arange(n), np.diff(a_starts))
                a_ids, a_rows = a_ids[good[a_rows]].astype(np.int64), a_rows[good[a_rows]]
                b_ids, b_rows = b_ids[good[b_rows]], b_rows[good[b_rows]]

                a_last, b_last = last_tokens(own.lengths[a_ids], other.lengths[b_ids])
                ending = np.flatnonzero(a_last == np.arange(len(a_last)))
                group_of = np.zeros(len(a_ids), np.int64)
                group_of[ending] = np.arange(len(ending))
                a_group, b_group = group_of[a_last], group_of[b_last]
                b_in_group = np.bincount(b_group, minlength=len(ending))
                a_in_group = np.bincount(a_group, minlength=len(ending))
                b_upto, a_upto = np.cumsum(b_in_group), np.cumsum(a_in_group)
                links = a_ids[ending] * other.size + b_ids[b_upto - 1]

                spot_a = np.arange(len(a_ids)) + (b_upto - b_in_group)[a_group]
                spot_b = np.arange(len(b_ids)) + a_upto[b_group]
                written = np.empty((len(a_ids) + len(b_ids), decimals.shape[1]), np.uint8)
                written[spot_a], written[spot_b] = decimals[a_ids], decimals[b_ids]
                written[:, 0] = ord(",")
                group_starts = spot_a[a_upto - a_in_group]
                written[group_starts, 0] = ord(";")
                written[spot_b[b_upto - b_in_group], 0] = ord("|")
                group_rows = a_rows[ending]
                written[group_starts[np.diff(group_rows, prepend=-1) > 0], 0] = 0
                rows = np.empty(len(written), np.int64)
                rows[spot_a], rows[spot_b] = a_rows, b_rows
                used = written != 0
                sizes = np.bincount(rows, used.sum(axis=1), n)

                def places(counts: np.ndarray) -> np.ndarray:
                    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

                groups_per_row = np.bincount(group_rows, minlength=n)
                columns = [
                    batch.column(0).slice(first, n), pa.array(np.bincount(a_rows, minlength=n)), pa.array(np.bincount(b_rows, minlength=n)),
                    pa.array(groups_per_row),
                    pa.StringArray.from_buffers(n, pa.py_buffer(places(sizes)), pa.py_buffer(written[used])),
                    pa.ListArray.from_arrays(pa.array(places(groups_per_row)), pa.array(links)),
                ]
                yield pa.record_batch(columns, names=[field.split()[0] for field in _ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, _ALIGNED)


def count_links(linked: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """(link, n, best) for each link of ``linked`` (links): how often it occurs, and whether no other link of its id of B occurs more often."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = pieces(tokenizer_folder).size
        for batch in few_links(batches):
            link, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.record_batch([pa.array(link), pa.array(link % size), pa.array(n)], names=["link", "b", "n"])

    counts = linked.select("links").mapInArrow(tally, "link long, b long, n long").groupBy("link", "b").agg(F.sum("n").alias("n"))
    counts = stored(counts, "link-counts", batch_bytes=BATCH_BYTES)
    # One row for each id of B.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of links.

    n_best counts a row's links that are the most frequent ones of their id of B in all rows, ties
    included; count_sum adds up how often each of its links occurs in all rows.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned", batch_bytes=BATCH_BYTES)
    counts = stored(count_links(rows, tokenizer_folder), "rated-links")
    top = counts.orderBy(F.desc("n"), "link").limit(FREQUENT).toPandas().sort_values("link")
    frequent = rows.sparkSession.sparkContext.broadcast(tuple(top[name].to_numpy() for name in ("link", "n", "best")))

    def known(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each link among the frequent ones, and whether it is one."""
        place = np.minimum(np.searchsorted(frequent.value[0], links), max(len(frequent.value[0]) - 1, 0))
        return place, frequent.value[0][place] == links if len(frequent.value[0]) else np.zeros(len(links), bool)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_links(batches):
            lists = batch.column(1)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            place, there = known(lists.flatten().to_numpy())
            place, owner = place[there], owner[there]
            _, n, best = frequent.value
            # Sums of whole numbers, in whole numbers.
            total = np.zeros(len(lists), np.int64)
            np.add.at(total, owner, n[place])
            found = [pa.array(np.bincount(owner[best[place]], minlength=len(lists))), pa.array(total)]
            yield pa.record_batch([batch.column(0), *found], names=["row", "n_best", "count_sum"])

    def pick_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_links(batches):
            lists = batch.column(1)
            owner = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            links = lists.flatten().to_numpy()
            there = known(links)[1]
            yield pa.record_batch([pa.array(owner[~there]), pa.array(links[~there])], names=["row", "link"])

    linked = rows.select("row", "links")
    others = linked.mapInArrow(pick_others, "row long, link long").join(counts, "link")
    rated = linked.mapInArrow(add_up, "row long, n_best long, count_sum long").unionByName(
        others.select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum"))
    )
    sums = rated.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    sums = stored(sums, "link-sums", batch_bytes=BATCH_BYTES)
    return rows.withColumn("n_links", F.size("links").cast("long")).drop("links").join(sums, "row").drop("row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens under the two public tokenizers align, with a digest of the groups."""
    groups = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = align(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("groups_sha256", groups).drop("groups")
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
