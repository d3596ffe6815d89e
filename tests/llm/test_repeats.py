import random

import numpy as np
import pytest

from flatfold.llm import repeats

SCHEMA = "doc_id long, text string, key string, start int, spans string"


def by_brute_force(texts, length):
    """{doc_id: (spans, rest)} with every string of ``length`` bytes looked up among all that start anywhere."""
    whole = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    times = {}
    for _, data in whole:
        for i in range(len(data) - length + 1):
            times[data[i : i + length]] = times.get(data[i : i + length], 0) + 1
    found = []
    for doc_id, data in whole:
        gone = np.zeros(len(data) + 2, np.int8)
        for i in range(len(data) - length + 1):
            if times[data[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = 1
        edges = np.flatnonzero(np.diff(gone))
        rest = bytes(b for b, cut in zip(data, gone[1:]) if not cut)
        found.append((doc_id, list(zip(edges[::2].tolist(), edges[1::2].tolist())), rest))
    return sorted(found, key=repr)


def mosaics(seed):
    """Texts put together from shared and own passages of all lengths, some with letters of several bytes."""
    draw = random.Random(seed)

    def passage(n):
        return "".join(draw.choices("ab cdéß漢", k=n))

    shared = [passage(draw.randrange(5, 60)) for _ in range(12)]
    texts = ["".join(draw.choice([passage(draw.randrange(30)), draw.choice(shared)]) for _ in range(draw.randrange(8))) for _ in range(60)]
    return [*enumerate(texts), (60, None), (61, ""), (62, "a" * 500), (63, "ab" * 300), (64, texts[3]), (64, texts[3])]


@pytest.mark.parametrize("shard_stretches", [8000, 3])
def test_removed_bytes_match_brute_force(spark, shard_stretches):
    texts = mosaics(5)
    docs = spark.createDataFrame([(doc_id, text, "k", 1, "s") for doc_id, text in texts], SCHEMA)
    found = repeats.remove_repeats(docs, 24, shard_stretches).collect()
    assert all(r.n_bytes == len(r.kept) + sum(span.end - span.start for span in r.removed) for r in found)
    assert sorted(((r.doc_id, [tuple(span) for span in r.removed], bytes(r.kept)) for r in found), key=repr) == by_brute_force(texts, 24)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffix_array_and_common_prefixes():
    strings = [b"banana", b"anab", b"\x00\x00\x00", b"ab" * 20, b"nana"]
    data, ends = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([len(s) for s in strings])
    suffixes = [s[i:] for s in strings for i in range(len(s))]
    order = repeats.suffix_array(data, ends)
    assert [suffixes[i] for i in order] == sorted(suffixes)
    prefix, before = repeats.common_prefixes(data, ends, order)
    for i, suffix in enumerate(suffixes):
        if before[i] >= 0:
            other = suffixes[before[i]]
            same = next((k for k, (x, y) in enumerate(zip(suffix, other)) if x != y), min(len(suffix), len(other)))
            assert prefix[i] == same
