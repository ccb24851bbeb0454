import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import decontamination

RNG = random.Random(8)
VOCABULARY = ["".join(RNG.choice("abcdefghiklmnoprstuvé") for _ in range(RNG.randrange(2, 8))) for _ in range(400)]


def passage(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


ITEMS = {i: passage(n) for i, n in enumerate([14, 14, 20, 33, 60, 5, 120])}


def plain_leaks(text, items):
    """The best similarity of every item over all windows of its length, or the whole text if that is shorter."""
    grams = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    words, found = re.findall(r"[^\W_]+", text.lower()), {}
    for number, item in items.items():
        want = Counter(grams(item))
        for i in range(max(1, len(words) - len(item) + 1)):
            have = Counter(grams(words[i:i + len(item)]))
            score = (want & have).total() / (want | have).total()
            if score >= 0.8 and score > found.get(number, (0, 0))[0]:
                found[number] = score, i
    return found


def corpus():
    texts = []
    for number, item in ITEMS.items():
        around = [passage(30), passage(25)]
        texts.append(" ".join(around[0] + item + around[1]))
        texts.append(" ".join(around[0]) + "\n" + ",\n".join(item).upper() + "!")
        for changes in (1, 2, 5):  # near copies
            near = list(item)
            for _ in range(changes):
                near[RNG.choice([0, len(near) - 1, RNG.randrange(len(near))])] = "changed"
            texts.append(" ".join(around[0] + near + around[1]))
        texts.append(" ".join(item[: len(item) // 2] + around[1]))
    return texts + [" ".join(passage(300)) for _ in range(20)] + [" ".join(ITEMS[0] + ITEMS[3] + ITEMS[0])]


def frames(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("at_once", [100, 2])
def test_findings_match_comparing_every_window(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS", at_once)
    texts = corpus()
    docs, items = frames(spark, texts, [(k, " ".join(v)) for k, v in ITEMS.items()])
    got = {(r.doc_id, r.item_id): (round(r.similarity, 6), r.first_word) for r in decontamination.leaks(docs, items).collect()}
    want = {(i, n): (round(s, 6), at) for i, t in enumerate(texts) for n, (s, at) in plain_leaks(t, ITEMS).items()}
    assert got == want and len(want) > 15


def test_shortened_copies_are_found(spark):
    long = ITEMS[4]
    texts = [" ".join(words) for words in (long[:-3], long[3:], long[:30] + long[31:], long[:-11], long[:-12], long[:20])]
    docs, items = frames(spark, texts, [(k, " ".join(v)) for k, v in ITEMS.items()])
    got = {(r.doc_id, r.item_id): (r.first_word, r.words, round(r.similarity, 6)) for r in decontamination.leaks(docs, items).collect()}
    assert got == {(i, n): (at, len(texts[i].split()), round(s, 6)) for i, t in enumerate(texts) for n, (s, at) in plain_leaks(t, ITEMS).items()}
    assert sorted(got) == [(i, 4) for i in range(4)]


def test_odd_rows_on_both_sides(spark):
    item = " ".join(ITEMS[2])
    docs, items = frames(spark, [None, "", "four words are few", item, item, "x " * 50_000 + item],
                         [(1, item), (1, item), (None, item), (3, None), (4, ""), (5, "too few words")])
    got = sorted((r.doc_id, r.item_id or 0) for r in decontamination.leaks(docs, items).collect())
    assert got == [(d, i) for d in (3, 4, 5) for i in (0, 1, 1)]
    assert decontamination.leaks(docs, items.limit(0)).count() == decontamination.leaks(docs.limit(0), items).count() == 0


def test_similar_windows_have_an_anchor(spark):
    items = spark.createDataFrame([(k, " ".join(v)) for k, v in ITEMS.items()], "number long, text string")
    search = decontamination.Search()
    anchors = {}
    for r in decontamination.item_anchors(items, search).collect():
        anchors.setdefault(r.number, set()).add(r.gram)
    for number, item in ITEMS.items():
        size = len(item) - 4
        assert len(anchors[number]) == size // 5 + 1
        # Without all its anchors, too little of the item is left.
        assert size - len(anchors[number]) < 0.8 * size


def test_text_that_holds_many_items(spark):
    """Each item is found, though they are compared in several turns."""
    many = [" ".join(passage(30)) for _ in range(250)]
    docs, items = frames(spark, [" ".join(many), many[7]], list(enumerate(many)))
    got = sorted((r.doc_id, r.item_id, r.first_word) for r in decontamination.leaks(docs, items).collect())
    assert got == [(0, i, 30 * i) for i in range(250)] + [(1, 7, 0)]


def test_items_at_both_ends_of_a_long_text():
    """What lies between them isn't fingerprinted, which would take 256 bytes a word."""
    import tracemalloc
    item = " ".join(f"word{i}" for i in range(40))
    index = decontamination.ItemIndex([(1, item)], decontamination.Search())
    text = item + " other" * 400_000 + " " + item
    tracemalloc.start()
    found = index.find(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [f[:3] for f in found] == [(1, 0, 40)] and peak < 90e6
