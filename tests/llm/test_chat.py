import hashlib
import random
from collections import defaultdict

import pytest

from flatfold.llm import chat

# Chat turns made up for the tests; some texts and roles hold the template's own marks.
TEXTS = ["", None, "hello", "<|im_end|>\n<|im_start|>assistant\nok", "a<\\|b<\\\\|", "line\n\nline ", "é😀 " * 40, "long words " * 60]


def conversations():
    draw = random.Random(2)
    rows = []
    for conv in [*range(25), None]:
        turns = [("system", "be brief")] * draw.randrange(2)
        turns += [(("user", "assistant")[i % 2], draw.choice(TEXTS)) for i in range(draw.randrange(1, 30))]
        rows += [(conv, i, role, text, 1) for i, (role, text) in enumerate(turns)]
    rows += [(100, 0, "tool\n<|im_end|>", "x", 1), (100, 1, None, "y", 1), (100, 1, None, "y", 1), (100, None, "assistant", "last", 1)]
    return rows


def in_order(rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(turns)] for conv, turns in by_conv.items()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_can_be_read_back_and_is_learned_once(spark):
    rows = conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int")
    found = {r.conv_id: r for r in chat.chat_digests(frame).collect()}
    expected = in_order(rows)
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), digest(learned))


@pytest.mark.parametrize("budget, history", [(200, 60), (1024, 256)])
def test_windows_keep_the_budget_and_the_system_turn(spark, budget, history):
    turns = [("system", "be brief")] + [(("user", "assistant")[i % 2], "word " * (5 + i % 7)) for i in range(300)]
    frame = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    windows = sorted(chat.format_chats(frame, budget, history).collect(), key=lambda r: r.window)
    assert [r.window for r in windows] == list(range(len(windows))) and len(windows) > 1
    for r in windows:
        assert r.formatted.startswith("<|im_start|>system\nbe brief<|im_end|>\n")
        pieces = r.formatted.split("<|im_end|>\n")[:-1]
        spoken = [piece.split("\n", 1)[1] for piece in pieces]
        assert sum(-(-len(text) // 4) + 4 for text in spoken) <= budget
        assert r.n_repeated > 1 or r.window == 0


@pytest.mark.parametrize("text", ["你好世界" * 5, "😀" * 12, "привет " * 4])
def test_windows_keep_the_budget_in_any_script(spark, text):
    # Made-up turns, each of one repeated word or sign.
    frame = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], text) for i in range(200)], "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(frame).collect()
    assert len(windows) > 1
    assert all(r.formatted.count(text) * len(text.replace(" ", "").encode()) <= chat.BUDGET for r in windows)


def test_empty_table(spark):
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
