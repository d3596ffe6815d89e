"""Documents linked by the Jaccard similarity of their word shingles, exactly and without all pairs.

Two sets of sizes s and t with similarity r differ in at most ``(1 - r) / (1 + r) * (s + t)`` elements.
The universe of shingles is hashed into more segments than that, with a scheme for each band of
sizes, so that two similar sets must agree in at least one segment. A segment may also allow one
difference, by indexing its subsets with one element deleted; it then counts for two. An allocation
by expected cost decides how many segments do, and how many more there are than needed, which lets
most sets leave out their empty segments. Sets that share a signature are candidates; links are
verified on the texts.

Nothing grows with the square of a group of copies. Equal sets are one node. The sets that share a
signature are compared with one pivot, the most central of them, and linked ones form components. What
the others differ in from their pivot tells them apart much better than what they have in common: two
similar sets with the same pivot share differences, and at least one of the rarest. So sets of different
components are grouped anew by pivot and rare difference, compared with a pivot of the new group, and
only those still left together are compared pair by pair.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.llm.components import components
from flatfold.llm.storage import passing_tables, stored
from flatfold.llm.textbytes import BYTE_CODES, LOWER, mixed, slices, word_hashes, words

WORDS = 3
#: Similarity of linked documents, in percent.
PERCENT = 90
#: How often groups are compared with a pivot and grouped anew before what is left is compared in pairs.
LEVELS = 1
#: Counters for how frequent shingles are; they only order shingles, so sharing a counter is harmless.
COUNTERS = 1 << 18

#: What comparing two texts costs, in signatures stored.
COMPARISON = 20

_LOWER_CODES = BYTE_CODES[LOWER]
_SEEDS = np.random.default_rng(90).integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_HALF = np.uint64(32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes. A text with fewer words has one shingle of all."""
    start, end, text = words(data, offsets)
    hashed = word_hashes(data, start, end, _LOWER_CODES)
    joined = hashed.copy()
    for step in range(1, length):
        joined[:-step] = joined[:-step] * _SEEDS[0] + hashed[step:] if step < len(hashed) else 0
    joined = mixed(joined)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= length:
            sets.append(np.unique(joined[first : last - length + 1]))
        else:
            whole = np.full(min(last - first, 1), last - first, np.uint64)
            for place in range(first, last):
                whole = mixed(whole * _SEEDS[1] + hashed[place : place + 1])
            sets.append(whole)
    return sets


@lru_cache(maxsize=8)
def size_bands(percent: int) -> list[int]:
    """First size of each band. Similar sets lie in one band or in neighbouring ones.

    A band is twice as wide as similarity reaches, so about half of the sets need the next band too.
    """
    firsts = [1]
    while firsts[-1] < 1 << 40:
        firsts.append(firsts[-1] * 100 // percent * 100 // percent + 1)
    return firsts


@dataclass(frozen=True)
class Scheme:
    """Segments of a size band; the last ``loose`` ones allow one difference."""

    segments: int
    loose: int


def most_differences(size: int, other: int, percent: int) -> int:
    """In how many elements similar sets of these sizes differ at most."""
    return (100 - percent) * (size + other) // (100 + percent)


@lru_cache(maxsize=1024)
def allocate(largest: int, percent: int, n_sets: int) -> Scheme | None:
    """The cheapest scheme for sets up to ``largest`` that leaves no similar pair out; None if only equal sets are similar.

    Costs are the signatures of a set at the small end of the band, and the comparisons with unrelated
    sets when both have so many empty segments that these must be indexed too.
    """
    differences = most_differences(largest, largest, percent)
    if not differences:
        return None
    size = largest * (percent / 100) ** 2
    loose = np.unique(np.linspace(0, (differences + 1) // 2, 33).astype(np.int64))[:, None]
    spare = np.unique(np.geomspace(1, differences + 4, 33).astype(np.int64))[None, :]
    segments = differences + spare - loose
    inside = size / segments
    needed = most_differences(int(size), int(size * 100 / percent), percent) + 1
    # The weight of empty segments is taken as a multiple of a Poisson number.
    tight_empty, loose_empty = (segments - loose) * np.exp(-inside), 2 * loose * (1 + inside) * np.exp(-inside)
    empty = tight_empty + loose_empty
    multiple = (tight_empty + 2 * loose_empty) / empty
    expected, limit = empty / multiple, (segments + loose - needed + 1) / multiple
    crowded = np.where(limit > expected, np.exp(limit - expected + limit * np.log(expected / limit)), 1.0)
    indexed = np.minimum(1.0, (needed + empty) / (segments + loose)) * (segments + loose * inside)
    cost = indexed + COMPARISON * limit * crowded * np.minimum(1.0, n_sets * crowded)
    row, column = np.unravel_index(np.argmin(cost), cost.shape)
    return Scheme(int(segments[row, column]), int(loose[row, 0]))


def signatures(shingles: np.ndarray, percent: int, n_sets: int) -> np.ndarray:
    """The signatures of a set under the schemes of its own band and of the next, if similar sets reach it.

    Segments weigh 1, loose ones 2, and similar sets agree in segments of a total weight above
    ``spare``. If the set's empty segments weigh no more than that, they are left out, and so are the
    last segments up to the rest of it: one segment in which both sets agree always remains.
    """
    firsts = size_bands(percent)
    own = bisect_right(firsts, len(shingles)) - 1
    found = []
    for band in (own, own + 1):
        largest = firsts[band + 1] - 1
        scheme = allocate(largest, percent, n_sets)
        if scheme is None or (band > own and len(shingles) * 100 // percent < firsts[band]):
            continue
        codes = mixed(shingles * _SEEDS[band])
        segment = ((codes >> _HALF) * np.uint64(scheme.segments) >> _HALF).astype(np.int64)
        low = np.bincount(segment, codes & np.uint64(0xFFFFFFFF), scheme.segments).astype(np.uint64)
        sums = low + (np.bincount(segment, codes >> _HALF, scheme.segments).astype(np.uint64) << _HALF)
        named = np.arange(scheme.segments, dtype=np.uint64) * _SEEDS[1] + _SEEDS[band]

        inside = np.bincount(segment, minlength=scheme.segments)
        weight = np.ones(scheme.segments, np.int64)
        weight[scheme.segments - scheme.loose :] = 2
        other = min(largest, len(shingles) * 100 // percent)
        spare = scheme.segments + scheme.loose - most_differences(len(shingles), other, percent) - 1
        spare -= int(weight[inside < weight].sum())
        fewest, used = 0, scheme.segments
        if spare >= 0:
            fewest = 1
            used -= int(np.searchsorted(np.cumsum(weight[::-1]), spare, side="right"))
        found.append(mixed(sums * _SEEDS[2] + named)[:used][inside[:used] >= fewest])
        loose = (weight[segment] == 2) & (segment < used) & (inside[segment] > fewest)
        found.append(mixed((sums[segment[loose]] - codes[loose]) * _SEEDS[2] + named[segment[loose]]))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _sets_of(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, n, low, high, signatures): the set's size, a 128-bit digest, and its signatures."""
    n_sets = docs.count()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, length)
                size = np.array([len(own) for own in sets], np.int64)
                low = np.array([own.sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
                high = np.array([mixed(own).sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
                signed = [signatures(own, percent, n_sets) if len(own) else own for own in sets]
                ends = np.concatenate([[0], np.cumsum([len(own) for own in signed])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signed).view(np.int64)))
                columns = [batch.column(0).slice(first, len(sets)), pa.array(size), pa.array(low), pa.array(high), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "low", "high", "signatures"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(make, "doc_id long, n long, low long, high long, signatures array<long>")


def _repeated(postings: DataFrame) -> DataFrame:
    """The rows of ``postings`` (key, node) whose key occurs again, and the outermost rows of each task.

    All rows are sorted once by key and node. Ranges split a frequent key over several tasks.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, follows = None, True
        for batch in batches:
            if batch.num_rows:
                rows = batch if last is None else pa.concat_batches([last, batch])
                keys = rows.column(0).to_numpy()
                equal = np.concatenate([[follows], keys[1:] == keys[:-1]])
                yield rows.slice(0, len(keys) - 1).filter(pa.array(equal[:-1] | equal[1:]))
                last, follows = rows.slice(len(keys) - 1), bool(equal[-1])
        if last is not None:
            yield last

    ordered = postings.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(keep, "key long, node long")


def _frequencies(texts: DataFrame, length: int) -> np.ndarray:
    """How frequent shingles are in ``texts`` (text), in a fixed number of counters."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                sets = shingle_sets(data, offsets, length)
                counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], names=["slot", "n"])

    counted = texts.select("text").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted["slot"]] = counted["n"]
    return frequency


def rare_differences(own: np.ndarray, pivot: np.ndarray, percent: int, frequency: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(how many elements differ from the pivot, from any similar set at most, the rarest differences from the pivot).

    If two sets x and y with the same pivot are similar but not both similar to it, and x differs from the
    pivot in no more elements than y, then one of x's first ``most // 2 + 1`` differences is among y's
    returned ones. The common order puts elements that the pivot lacks first, and then goes by frequency.
    """
    # With a symmetric difference of at most d between x and y, |Dx & Dy| >= (|Dx| + |Dy| - d) / 2.
    added = np.setdiff1d(own, pivot, assume_unique=True)
    missing = np.setdiff1d(pivot, own, assume_unique=True)
    apart = np.concatenate([added, missing])
    most = most_differences(len(own), len(own) * 100 // percent, percent)
    counts = frequency[(apart % np.uint64(len(frequency))).astype(np.int64)]
    order = np.lexsort((apart, counts, np.arange(len(apart)) >= len(added)))
    return len(apart), most, apart[order[: most + 1]]


def _compared(pairs: DataFrame, texts: DataFrame, length: int, percent: int, frequency: Broadcast) -> DataFrame:
    """(node, pivot, similar, apart, most, keys) for ``pairs`` (node, pivot): keys are the rarest differences from the pivot."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            for column in (0, 1):
                ids = batch.column(column).to_numpy()
                fresh = [row for row, i in zip(*np.unique(ids, return_index=True)[::-1]) if i not in known]
                for first, data, offsets in slices(batch.column(2 + column).take(pa.array(fresh, pa.int64()))):
                    known.update(zip(ids[fresh[first:]].tolist(), shingle_sets(data, offsets, length)))
            found = []
            for node, pivot in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                one, other = known[node], known[pivot]
                apart, most, rare = rare_differences(one, other, percent, frequency.value)
                similar = apart <= most_differences(len(one), len(other), percent)
                # Differences from other pivots have other keys.
                keys = mixed(rare + mixed(np.array([pivot], np.int64).view(np.uint64)) * _SEEDS[3]).view(np.int64)
                found.append((similar, apart, most, keys))
            similar, apart, most, keys = zip(*found) if found else ((), (), (), ())
            columns = [*batch.select([0, 1]).columns, pa.array(similar, pa.bool_()), pa.array(apart, pa.int64()), pa.array(most, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "pivot", "similar", "apart", "most", "keys"])

    with_one = pairs.join(texts.select("node", "text"), "node")
    with_both = with_one.join(texts.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    return with_both.select("node", "pivot", "text", "pivot_text").mapInArrow(
        check, "node long, pivot long, similar boolean, apart long, most long, keys array<long>"
    )


#: Whether a difference is among the first ones of its node.
_FIRST = "place <= most div 2"


def _open_groups(compared: DataFrame, around: DataFrame) -> DataFrame:
    """(key, node, apart, most, place, component): nodes of ``compared`` by rare difference, where similar ones may still be apart.

    Two similar nodes are in different components, and the difference is among the first ones of one of them.
    """
    placed = compared.join(around, "node", "left").withColumn("component", F.coalesce("found", "node"))
    several = placed.groupBy("pivot").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    places = placed.join(several, "pivot", "left_semi").select("node", "pivot", "apart", "most", "component", "keys")
    # Most differences occur once. Only the others, few, get their further columns.
    repeated = _repeated(places.select(F.explode("keys").alias("key"), "node"))
    of_node = repeated.groupBy("node").agg(F.collect_set("key").alias("shared"))
    found = places.join(of_node, "node").withColumn("shared", F.array_intersect("keys", "shared"))
    keyed = stored(found.select("node", "apart", "most", "component", "keys", F.explode("shared").alias("key")).select(
        "key", "node", "apart", "most", "component", (F.array_position("keys", F.col("key")) - 1).alias("place")
    ), "shared-differences")
    shared = keyed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max(F.expr(_FIRST)).alias("any_first"))
    return keyed.join(shared.where("least <> most and any_first"), "key", "left_semi")


def _pairs_left(groups: DataFrame) -> DataFrame:
    """(node, pivot) for nodes of different components that may be similar, by a difference that they share.

    If it is the first one that they share, they share no more than follow it in both. That must be
    enough for two similar sets, so pairs that meet only in frequent differences are left out.
    """
    columns = ["apart", "most", "place", "component"]
    one = groups.where(_FIRST)
    other = groups.select("key", F.col("node").alias("pivot"), *[F.col(c).alias(f"other_{c}") for c in columns])
    shared = F.least(F.col("apart") - F.col("place"), F.col("other_apart") - F.col("other_place"))
    enough = 2 * shared >= F.col("apart") + F.col("other_apart") - F.least("most", "other_most")
    pairs = one.join(other, "key").where("component <> other_component and apart <= other_apart").where(enough)
    return pairs.select(F.least("node", "pivot").alias("node"), F.greatest("node", "pivot").alias("pivot")).distinct()


def _numbered(docs: DataFrame, row: str = "_row") -> DataFrame | None:
    """``docs`` with ``row``, a number for each row in the order of doc_id and text; None if no doc_id repeats.

    A null id has no number.
    """
    doc_id = F.col("doc_id").cast("long")
    if docs.where(doc_id.isNotNull()).groupBy(doc_id.alias("id")).agg(F.count("*").alias("times")).where("times > 1").isEmpty():
        return None
    ordered = docs.repartitionByRange(doc_id, "text").sortWithinPartitions(doc_id, "text", *docs.columns)
    return stored(ordered.withColumn(row, F.when(doc_id.isNotNull(), F.monotonically_increasing_id())), "numbered-rows")


def link_documents(docs: DataFrame, length: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with n_shingles and component_id.

    Documents whose sets have a similarity of at least ``percent`` are linked; component_id is the
    smallest doc_id reachable by links, itself included. Letters A-Z read as small. A null or empty
    text, or one of white space, has no shingle and is linked with nothing. Rows that repeat an id are
    documents of their own, linked only by their texts. A null id gets the component of an equal set, if any.
    """
    docs = docs.select("doc_id", "text")
    rows = _numbered(docs)
    if rows is None:
        return _linked(docs, length, percent)
    linked = _linked(rows.select(F.col("_row").alias("doc_id"), "text"), length, percent)
    ids = rows.where("_row is not null").select(F.col("_row").alias("row"), F.col("doc_id").cast("long").alias("id"))
    own = ids.select(F.col("row").alias("doc_id"), F.col("id").alias("own_id"))
    first = ids.select(F.col("row").alias("component_id"), F.col("id").alias("first_id"))
    return linked.join(own, "doc_id", "left").join(first, "component_id", "left").select(
        F.col("own_id").alias("doc_id"), "n_shingles", F.col("first_id").alias("component_id")
    )


def _linked(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``link_documents`` for ``docs`` (doc_id, text) in which no id repeats, except null, as a stored table."""
    with passing_tables(docs.sparkSession):
        return stored(_components_of(docs, length, percent), "linked-documents", stays=True)


def _shared_signatures(sets: DataFrame, digest: list[str]) -> tuple[DataFrame, DataFrame]:
    """The different sets (n, low, high, node), and (key, node, members) for signatures that several of them have."""
    classes = sets.where("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("node")).where("node is not null")
    classes = stored(classes, "equal-sets", stays=True)
    copies = stored(sets.select("doc_id", *digest).join(classes, digest).where("doc_id <> node").select("doc_id", *digest), "equal-copies")
    first_of_class = sets.where("doc_id is not null").join(copies, ["doc_id", *digest], "left_anti")
    postings = first_of_class.select(F.explode("signatures").alias("key"), F.col("doc_id").alias("node"))
    repeated = stored(_repeated(postings), "repeated-signatures")
    buckets = repeated.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return classes, stored(repeated.join(buckets, "key"), "shared-signatures", stays=True)


def _components_of(docs: DataFrame, length: int, percent: int) -> DataFrame:
    digest = ["n", "low", "high"]
    with passing_tables(docs.sparkSession):
        signed = stored(_sets_of(docs, length, percent), "shingle-sets")
        sets = stored(signed.drop("signatures"), "set-digests", stays=True)
        classes, shared = _shared_signatures(signed, digest)
    centrality = shared.groupBy("node").agg(F.sum("members").alias("met"))
    texts = stored(docs.join(centrality, F.col("doc_id") == F.col("node"), "left_semi").withColumnRenamed("doc_id", "node"), "candidate-texts")
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(texts, length))

    # The most central set of a signature is the first pivot, later the one least apart from the pivot before.
    groups = shared.join(centrality, "node").select("key", "node", (-F.col("met")).alias("apart"))
    links = None
    for level in range(LEVELS + 1):
        if level < LEVELS:
            pivots = groups.groupBy("key").agg(F.min_by("node", F.struct("apart", "node")).alias("pivot"))
            pairs = groups.join(pivots, "key").where("node <> pivot").select("node", "pivot").distinct()
        else:
            pairs = _pairs_left(groups)
        compared = stored(_compared(pairs, texts, length, percent, frequency), "compared-sets")
        similar = compared.where("similar").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
        links = similar if links is None else links.unionByName(similar)
        final = components(links)
        if level < LEVELS:
            groups = stored(_open_groups(compared, final.withColumnRenamed("component", "found")), "open-groups")

    of_class = classes.join(final, "node", "left").select(*digest, F.coalesce("component", "node").alias("component"))
    return sets.join(of_class, digest, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, length: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each linked group, the one with the smallest doc_id.

    Of rows in a group that repeat this id, the one with the smallest text stays. Rows with a null id all stay.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = _numbered(docs, row)
    if rows is None:
        rows = docs.withColumn(row, F.col("doc_id").cast("long"))
    linked = _linked(rows.select(F.col(row).alias("doc_id"), "text"), length, percent)
    surplus = linked.where("component_id <> doc_id").select(F.col("doc_id").alias(row))
    return rows.join(surplus, row, "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 90 % similarity of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))
