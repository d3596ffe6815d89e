import random
import re
from collections import Counter

import pytest

from flatfold.llm import mixing, quality

WORD = r"[^\x20\x09-\x0D]+"


def targets_in_rounds(sizes):
    """Shares by weight; what capped sources leave is shared again until none is above its cap."""
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weight = {name: (1, 2, 3)[i % 3] for i, name in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[name] for name in open_)
        over = {name for name in open_ if level * weight[name] > 3 * sizes[name]}
        target.update({name: 3 * sizes[name] if over else level * weight[name] for name in over or open_})
        left -= sum(target[name] for name in over)
        open_ = open_ - over if over else set()
    return target


@pytest.mark.parametrize("seed", range(3))
def test_sources_are_taken_near_their_targets(spark, seed):
    draw = random.Random(seed)
    sources = [None, "", "B", "a", "b", "z", "é"]
    rows = [(i, "word " * draw.choice([1, 7, 20]), draw.choices(sources, [1, 2, 3, 9, 27, 81, 160])[0], 5, 6, "t") for i in range(3000)]
    rows += [(None, None, "a", 0, 0, "t"), (7, "x", None, 0, 0, "t"), (7, "x", None, 0, 0, "t"), (9, "", "silent", 0, 0, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, copies int, target_source string")
    found = mixing.mix_counts(docs).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    wanted, taken = targets_in_rounds(sizes), Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, target in wanted.items():
        assert taken[source] == pytest.approx(target, rel=0.1, abs=150)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(mixing.mix(docs.repartition(5)).collect())
    assert mixed.where("size not in (5, 0)").count() == 0


def test_mixing_an_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


TEXTS = [
    None, "", " ", "a", "a a a", "a a a a", "x\ny\nx\n\n \nx", "a b c a b c", "#" * 30 + " <b> 😀 é", "l\r\nl\r\n", "a b c d",
    "one two three four five six seven eight nine ten\n" * 6, " ".join(f"w{i}" for i in range(60)), " ".join(f"{i:030}" for i in range(60)),
    " ".join(f"w{i} <&>" for i in range(60)), "long text " * 30000,
]


def test_measurements_match_brute_force(spark):
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(TEXTS)], "doc_id int, text string, n_words string")
    for r in quality.measure(docs).collect():
        assert tuple(r[name] for name in quality.MEASURES) == measured(TEXTS[r.doc_id]), r.doc_id


def test_policies_and_their_cost(spark):
    docs = spark.createDataFrame([(i, text, -1) for i, text in enumerate(TEXTS)], "doc_id int, text string, failures int")
    ledger = quality.ledger(docs).collect()
    for version, rules in quality.POLICIES.items():
        failed = {r.doc_id: {rule for rule in rules if r.failures & quality.mask_of((rule,))} for r in ledger}
        kept = quality.passing(docs, version)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {doc_id for doc_id, own in failed.items() if not own}
        cost = {r.rule: (r.n_failed, r.n_rejected_alone) for r in quality.ablation(quality.ledger(docs), version).collect()}
        assert cost == {rule: (sum(rule in own for own in failed.values()), sum(own == {rule} for own in failed.values())) for rule in rules}


def test_quality_of_an_empty_table(spark):
    assert quality.passing(spark.createDataFrame([], "doc_id long, text string")).count() == 0
