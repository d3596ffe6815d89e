import random
import re

import pytest

from flatfold.llm import jaccard

SCHEMA = "doc_id long, text string, source string, n long, node string, _row int, signatures string"


def rows_of(texts):
    """Documents with further columns that have names the operator uses itself."""
    return [(doc_id, text, "web", 1, "x", 2, "y") for doc_id, text in texts]


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def by_brute_force(texts, length, percent):
    """{doc_id: (size, component)} from all pairs."""
    sets = {doc_id: shingles(text, length) for doc_id, text in texts}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: (len(own), root(doc_id)) for doc_id, own in sets.items()}


def near_copies(seed):
    """Texts in families whose members differ from each other by a few words, so that links form chains."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for family in range(12):
        words = draw.choices(vocabulary, k=draw.choice([2, 5, 12, 40, 130]))
        for _ in range(draw.choice([1, 3, 25])):
            if draw.random() < 0.6:
                words = list(words)
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            if draw.random() < 0.3:
                words = words + draw.choices(vocabulary, k=len(words) // 30)
            texts.append(" ".join(words))
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


def doubled(word, times):
    """A word of two letters that alternate such that hashes by powers of one number collide."""
    for _ in range(times):
        word += word.translate({97: 98, 98: 97})
    return word


ODD = [
    (12, doubled("a", 10)), (13, doubled("b", 10)), (14, "z" * 1_000_000), (15, "z" * 999_999),
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "One two"), (8, "É a b c"), (9, "é a b c"),
    (10, "same words here " * 2000), (11, "Same words\vhere " * 1999),
]


def template_copies(seed):
    """Many copies of two long texts, each with a few changed words, most of them not similar to each other."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(5000)]
    texts = []
    for _ in range(2):
        template = draw.choices(vocabulary, k=150)
        other = template[:100] + draw.choices(vocabulary, k=50)
        for words in [template] * 120 + [other] * 60:
            words = list(words)
            for _ in range(draw.choice([1, 2, 3, 4, 5, 8])):
                words[draw.randrange(150)] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    draw.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize("levels", [1, 2])
@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_links_match_all_pairs(spark, monkeypatch, length, percent, levels):
    monkeypatch.setattr(jaccard, "LEVELS", levels)
    texts = near_copies(length) + ODD + template_copies(length)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(docs, length, percent).collect()}
    assert found == by_brute_force(texts, length, percent)


def test_one_document_of_each_group_stays(spark):
    texts = [(3, "a b c d"), (1, "a b c d"), (2, "e f g h"), (2, "e f g h"), (None, "a b c d"), (4, None), (5, None)]
    kept = jaccard.one_of_each(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert kept.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "a b c d"), (1, "a b c d"), (2, "e f g h"), (4, ""), (5, "")]


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark):
    texts = [(1, "a b c d"), (2, "a b c d"), (2, "e f g h"), (3, "E f g h"), (4, "i j k l"), (4, "m n o p")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    kept = jaccard.one_of_each(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "a b c d"), (2, "e f g h"), (4, "i j k l"), (4, "m n o p")]
    linked = jaccard.link_documents(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in linked) == [(1, 1), (2, 1), (2, 2), (3, 2), (4, 4), (4, 4)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert jaccard.link_documents(docs).count() == 0
    assert jaccard.one_of_each(docs).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    import numpy as np

    draw = np.random.default_rng(1)
    for size in [1, 5, 9, 10, 19, 47, 300, 1111]:
        for _ in range(20):
            one = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
            other = one[draw.permutation(size)[: -(-size * percent // 100)]]
            if len(other) < size:
                assert np.intersect1d(jaccard.signatures(one, percent, 1000), jaccard.signatures(np.sort(other), percent, 1000)).size
