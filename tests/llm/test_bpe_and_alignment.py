import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from flatfold.llm import alignment, bpe

SCHEMA = "doc_id long, text string, ids string, links int, row string, n int"
#: Made-up pieces of text that meet every rule of the split pattern, special strings and rare characters.
PARTS = [
    "a", "b", "it", "s", "'s", "'t", "'re", "'LL", "'ll", "'", " ", "  ", "\n", "\t", "\r\n", "1", "22", "½", "٣", "é", "ß", "漢字",
    " ", "　", "\x85", "\x00", "!", "..", "\U0001f600", "é", "<|endoftext|>", "<|endof", "text|>", "<s>", "▁", "qzxj", "ﬁ", "straw", " berry",
]


def odd_texts(n):
    draw = random.Random(5)
    mixed = ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(n)]
    return [None, "", " ", "one", "one", " " * 1_000_000, "\n" * 300_000 + "x", "qzxj" * 50_000, *mixed]


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1, "y", 2) for i, text in enumerate(texts)], SCHEMA)


def test_ids_and_decoded_texts_equal_those_of_the_library(spark, byte_level):
    texts = odd_texts(2000)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(spark, texts))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = byte_level.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].text) == (ids, byte_level.decode(ids, skip_special_tokens=False)), repr((text or "")[:80])


def test_decoding_any_ids(spark, byte_level):
    lists = [None, [], [255], [50256, 33, 200], [162, 95, 120], [230, 30000]]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in bpe.decode(rows).collect()}
    assert found == {i: None if ids is None else byte_level.decode(ids, skip_special_tokens=False) for i, ids in enumerate(lists)}


def test_forgetting_fragments_changes_nothing(monkeypatch):
    import pyarrow as pa

    from flatfold.llm.textbytes import slices

    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1000)
    own = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    (_, data, offsets), = slices(pa.array(["some words", "and more words", "<|endoftext|>"] * 50))
    first = own.encode(data, offsets)[0].tolist()
    assert own.encode(data, offsets)[0].tolist() == first
    assert own.encode(data[:10], offsets[:2])[0].tolist() == first[:2]


def test_a_repeated_fragment_is_looked_up_once():
    import numpy as np

    class Counted(dict):
        asked = 0

        def __getitem__(self, fragment):
            self.asked += 1
            return super().__getitem__(fragment)

    own = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    data = np.frombuffer(b"one two " * 5000, np.uint8)
    first = own.encode(data, np.array([0, len(data)]))[0]
    fresh, own.known = own.known.fresh, Counted(own.known)
    own.known.fresh = fresh
    assert own.encode(data, np.array([0, len(data)]))[0].tolist() == first.tolist()
    assert own.known.asked < 10


def test_encoded_documents_digests(spark, byte_level, tmp_path):
    texts = ["Hello world", None, "a\n\nb <|endoftext|>"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r) for r in bpe.encoded_documents(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = byte_level.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        assert found[i] == (i, len(ids), *digests)


def aligned_by_hand(texts, byte_level):
    """{place: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)} token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = bpe.byte_characters()
    special = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special.encode_special_tokens = True
    groups, links = {}, {}
    for i, text in enumerate(texts):
        groups[i], links[i] = [], []
        if not text:
            continue
        a = [(t, bytes(byte_of[c] for c in special.id_to_token(t))) for t in special.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(model.id_to_piece(t)[3:5], 16)]) if model.is_byte(t) else model.id_to_piece(t).replace("▁", " ").encode()) for t in model.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            continue
        at_a = at_b = 0
        own_a, own_b = [], []
        a.reverse(), b.reverse()
        while a or b:
            if at_a <= at_b:
                own_a.append(a[-1][0])
                at_a += len(a.pop()[1])
            else:
                own_b.append(b[-1][0])
                at_b += len(b.pop()[1])
            if at_a == at_b:
                groups[i].append((own_a, own_b))
                links[i].append((own_a[-1], own_b[-1]))
                own_a, own_b = [], []
    counts = Counter(link for own in links.values() for link in own)
    most = Counter()
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    return {
        i: (
            sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links[i]),
            sum(counts[link] == most[link[1]] for link in links[i]), sum(counts[link] for link in links[i]),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own),
        )
        for i, own in groups.items()
    }


@pytest.mark.parametrize("frequent", [0, 40, 1 << 16])
def test_alignment_matches_a_walk_over_the_tokens(spark, byte_level, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = [text and text[:3000] for text in odd_texts(400)] + ["The same words appear again, strawberries."] * 5
    found = alignment.rate_links(alignment.align(documents(spark, texts)))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()} == aligned_by_hand(texts, byte_level)


def test_aligned_documents_digests(spark, byte_level, tmp_path):
    texts = ["Hello world", None, "<s> plain <|endoftext|>", ""]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = aligned_by_hand(texts, byte_level)
    for row in alignment.aligned_documents(spark, str(tmp_path)).collect():
        *counts, groups = expected[row.doc_id]
        assert tuple(row)[1:] == (*counts, hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_empty_table(spark):
    none = documents(spark, ["x"]).limit(0)
    assert bpe.decode(bpe.encode(none)).count() == 0
    assert alignment.rate_links(alignment.align(none)).count() == 0
