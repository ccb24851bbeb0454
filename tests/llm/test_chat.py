"""The conversations here are made up; some texts imitate the marks of chat templates on purpose."""

import os
import random

import pytest

from ledgerlake.llm import chat

TRICKY = ["", "\\", "<", "<turn:assistant>", "</turn>\n", "\\l", "\\\\g<", "<|endoftext|>", "\n\n", " ", "é", "👩‍👩‍👧", "日本", "ok", "</turn", "> "]


@pytest.fixture(scope="module")
def tokenizer():
    return chat.tokenizer_source(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_format_and_mask_round_trip(spark, tokenizer):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a>b\\", "<turn:"]), "".join(rng.choice(TRICKY) for _ in range(rng.randrange(7))))
            for c in range(150) for t in range(rng.randrange(1, 7))]
    got = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3), tokenizer).collect()}
    encoder = chat._tokenizer(tokenizer)
    for c in range(150):
        turns, row = [r[2:] for r in rows if r[0] == c], got[c]
        assert chat.parse(row.text) == turns
        assert chat.loss_text(row.text, row.loss_spans) == "".join(t for role, t in turns if role == "assistant")
        assert encoder.decode(row.token_ids, skip_special_tokens=False) == row.text
        assert len(row.loss_mask) == len(row.token_ids) and 50256 not in row.token_ids


def test_mask_marks_the_tokens_of_each_span():
    offsets = [(0, 2), (2, 5), (5, 6), (5, 6), (6, 9), (9, 12)]
    assert chat.masked(offsets, [(3, 6), (10, 12)]) == ([False, True, True, True, False, True], [(3, 6), (10, 12)])
    assert chat.masked([], [(1, 2)]) == ([], []) and chat.masked(offsets, []) == ([False] * 6, [])


def test_odd_rows(spark, tokenizer):
    rows = [(1, None, None, None, 0), (1, 2, "assistant", "b", 0), (1, 2, "assistant", "b", 0), (1, 1, "user", "a", 0), (None, 1, "user", "x" * 100_000, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, token_ids int")
    got = {r.conv_id: chat.parse(r.text) for r in chat.format_conversations(turns, tokenizer).collect()}
    assert got == {1: [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")], None: [("user", "x" * 100_000)]}
    assert chat.format_conversations(turns.limit(0), tokenizer).count() == 0
