import random
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import repeated_text


def plain_spans(texts, length):
    """Covered runs of every text, from a count of every string of ``length`` bytes."""
    datas = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        covered = np.zeros(len(d) + 2, dtype=int)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                covered[i + 1:i + length + 1] = 1
        edges = np.flatnonzero(np.diff(covered))
        out.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out


def some_texts(rng, n):
    """Texts of random words with shared passages, changed copies and parts that repeat themselves."""
    words = ["".join(rng.choices("abcdeé ", k=rng.randrange(1, 9))) for _ in range(300)]
    make = lambda k: " ".join(rng.choices(words, k=k))
    shared, texts = [make(40) for _ in range(6)], []
    for _ in range(n):
        kind = rng.randrange(5)
        if kind == 0 and texts:
            text = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice("xyz€")
            texts.append("".join(text))
        elif kind == 1:
            texts.append(make(rng.randrange(1, 30)) + rng.choice(["ab", "x", "the end. "]) * rng.randrange(1, 80) + make(5))
        else:
            texts.append(make(rng.randrange(1, 60)) + rng.choice(shared)[rng.randrange(50):] + make(rng.randrange(1, 60)))
    return texts + ["", None, "short", texts[0], texts[1], texts[1]]


@pytest.mark.parametrize("length, strips, piece", [(60, 1 << 15, 60_000), (17, 40, 90), (100, 3, 60_000)])
def test_spans_equal_counting_every_string(spark, monkeypatch, length, strips, piece):
    monkeypatch.setattr(repeated_text, "STRIPS", strips)
    monkeypatch.setattr(repeated_text, "PIECE", piece)
    texts = some_texts(random.Random(length), 120)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, data string, start int").repartition(3)
    found = {r.doc_id: [tuple(s) for s in r.repeated] for r in repeated_text.find(df, length).collect()}
    assert [found[i] for i in range(len(texts))] == plain_spans(texts, length)


def test_repeated_and_missing_keys_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e f g h i j k"), (1, "a b c d e f g h i j k"), (None, "z" * 30)], "doc_id long, text string")
    found = repeated_text.find(df, 20)
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.repeated]) for r in found.collect()) == [(0, [(0, 30)]), (1, [(0, 21)]), (1, [(0, 21)])]
    assert repeated_text.find(df.limit(0), 20).collect() == []


def test_shared_passages_between_aligned_strips():
    texts, shifts = [b"xxabcdefyy", b"abcdefzz", b"qabcde", b"abcdxf"], np.array([2, 0, 1, 0])
    shared = repeated_text.shared_passages(texts, shifts, 5)
    own = [np.flatnonzero(row[2 - shift:len(text) - 2 - shift]).tolist() for row, text, shift in zip(shared, texts, shifts)]
    assert own == [[2, 3], [0, 1], [1], []]  # places of abcde and bcdef
