import math
import random
import re
from collections import Counter

from ledgerlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, top):
    """Every document scored for every item."""
    counts = [(k, Counter(plain_terms(t))) for k, t in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scored = []
        for k, c in counts:
            norm = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in set(plain_terms(text)) if c[t])
            scored += [(-score, k is None, k)] if score else []
        out += [(item, r, k, -s) for r, (s, _, k) in enumerate(sorted(scored)[:top], 1)]
    return out


def some_texts(rng, n, words):
    return [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(words))) for _ in range(n)]


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 150)
    rng = random.Random(5)
    docs = list(enumerate(some_texts(rng, 700, 40)))
    docs += [(800 + i, docs[3][1]) for i in range(30)]  # ties
    docs += [(900, None), (901, ""), (902, "...!"), (None, docs[5][1]), (903, "É Straße-W3 w3_W3"), (904, "w1 " * 50_000), (3, docs[3][1])]
    items = [(i, t) for i, t in enumerate(some_texts(rng, 25, 12))] + [(90, docs[3][1]), (91, None), (92, "-"), (93, "É straße"), (90, docs[3][1])]
    got = lexical_search.ranked(spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, digest string, rank int").repartition(4),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    order = lambda rows: sorted(rows, key=lambda r: (r[0], r[1]))
    assert order(tuple(r) for r in got.collect()) == order(plain_ranking(docs, items, 10))


def test_items_in_several_passes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 40)
    docs, items = [("b", "red fox"), ("a", "red fox"), ("c", "blue")], [(i, t) for i, t in enumerate(["the red fox " * 3, "blue fox " * 4, "no " * 9])]
    frame = spark.createDataFrame(docs, "doc_id string, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in lexical_search.ranked(frame, asked, top=2).collect()) == sorted(plain_ranking(docs, items, 2))
    assert lexical_search.ranked(frame.limit(0), asked).collect() == lexical_search.ranked(frame, asked.limit(0)).collect() == []
