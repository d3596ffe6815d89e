import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatfold.llm import packing, secrets, tokens

# All credentials here are made up for the tests.
SERVICE = "ghp_" + "a1B2" * 7 + "zz"
SERVICE += secrets.checksum62(SERVICE[4:].encode())
TEXTS = [
    None, "", "password=", 'Password: "hunter2x"', "passwd = short", "my api_key='AbC/+=.-_1' apikey=abcdef", "token=password=secret123",
    "secret:secret:secret=abcdefg", "é AKIA" + "Q7" * 8 + " AKIAAKIA AKIA" + "A" * 15, "f" * 24 + " " + "0" * 23 + "漢" + "0123456789abcdef" * 9,
    f"x {SERVICE} {SERVICE[:-1]}_ token={SERVICE}", "token " * 50000 + "token=abcdef", "ABCDEF" * 5 + "abcdef" * 5, "x" * 5 + "a" * 24 + "x",
]
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def plain(text):
    """Spans of the basic kinds by searching each pattern in the whole text."""
    found = [(m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if len(m[1]) >= LEAST[kind]]
    return sorted(found, key=lambda span: (span[0], secrets.KINDS.index(span[2])))


def test_basic_kinds_match_plain_patterns():
    draw = random.Random(3)
    pieces = ["password", "ToKen", "api", "_", "key", "=", ":", " ", '"', "'", "AKIA", "A9" * 9, "0a" * 7, "é", "secret", "abc", "-", "ghp_", "\n"]
    for text in TEXTS + ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(3000)]:
        assert [span for span in secrets.find_secrets(text) if span[2] != "service"] == plain(text)


def test_service_tokens_need_a_right_checksum():
    wrong = SERVICE[:-1] + ("A" if SERVICE[-1] != "A" else "B")
    assert secrets.find_secrets(f"é {SERVICE}.") == [(2, 2 + len(SERVICE), "service")]
    assert secrets.find_secrets(f"é {wrong}.") == []


def test_redaction_keeps_all_other_columns(spark):
    rows = [(i, text, 7, "mine", "own") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars int, secrets string, redacted string")
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS)
    for r in clean.collect():
        assert (r.secrets, r.redacted) == ("mine", "own")
        changed = bool(secrets.find_secrets(TEXTS[r.doc_id]))
        assert (r.text != TEXTS[r.doc_id]) == changed and r.n_chars == (len(r.text) if changed else 7)
        assert not secrets.find_secrets(r.text)
    assert secrets.redact(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def encode():
    """The ids of a text by the tokenizers library."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def long_and_odd_texts():
    draw = random.Random(8)
    return [None, "", "<|endoftext|> é漢😀", "word " * 9000, " " * 1_000_000, "\n" * 1_000_000] + [" ".join(draw.choices(["so", "much", "text", "1234"], k=draw.randrange(400))) for _ in range(200)]


def test_limits_match_truncation_of_every_text(spark, encode):
    texts = long_and_odd_texts()
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n_docs int")
    lengths = [len(encode(text)) for text in texts]
    found = tokens.context_limits(tokens.length_histogram(docs), block=16).collect()
    assert {r.n_tokens: r.n_docs for r in found} == Counter(lengths)
    for r in found:
        within = [n for n in lengths if n <= r.n_tokens]
        assert (r.docs_within, r.tokens_within, r.docs_over) == (len(within), sum(within), len(lengths) - len(within))
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths) and r["quantile"] == pytest.approx(len(within) / len(lengths))
    assert tokens.context_limits(tokens.length_histogram(docs.limit(0))).count() == 0


@pytest.mark.parametrize("capacity, piece", [(256, 64), (100, 100)])
def test_packed_pieces_restore_every_document(spark, encode, capacity, piece):
    texts = long_and_odd_texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id int, text string, offset int")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.repartition(3), capacity, piece).collect():
        ids = np.frombuffer(r.ids, "<u4")
        by_doc[r.doc_id].append((r.start, ids.tolist(), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, len(ids)))
    for doc_id, text in enumerate(texts):
        ids = [*encode(text), packing.END_TOKEN]
        assert [x for _, own, _ in sorted(by_doc[doc_id]) for x in own] == ids
        assert {total for *_, total in by_doc[doc_id]} == {len(ids)}
    for pieces in by_sequence.values():
        ends = [0, *(offset + n for offset, n in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    assert packing.pack(docs.limit(0)).count() == 0


def test_windows_are_nearly_equal():
    lengths = np.random.default_rng(4).integers(1, 500, 3000)
    members = packing.fill_windows(lengths, 2048)
    assert sorted(members[members >= 0].tolist()) == list(range(3000))
    totals = np.append(lengths, 0)[members].sum(axis=1)
    assert totals.max() <= 2048 and lengths.sum() / (2048 * len(totals)) > 0.98
