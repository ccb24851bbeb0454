import random

import numpy as np
import pytest
import xxhash

from ledgerlake.llm import near_dup


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(codes, radius):
    """Smallest position reachable, by comparing every two codes."""
    root = list(range(len(codes)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(codes):
        for j in range(i):
            if bin(int(a) ^ int(codes[j])).count("1") <= radius:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(codes))]


def some_codes(rng, seeds, each):
    codes = set()
    for _ in range(seeds):
        code = rng.getrandbits(64)
        for _ in range(each):
            codes.add(code)
            for b in rng.sample(range(64), rng.randrange(5)):
                code ^= 1 << b
    return sorted(codes, key=lambda c: (c * 2654435761) % 2**61)


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b", "A b\x0bC d É e é", "x y z " * 5000, "to be or not to be"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert near_dup.fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_index_finds_what_comparing_all_pairs_finds(radius):
    codes = np.array(some_codes(random.Random(radius), 30, 20), dtype=np.uint64)
    a, b = near_dup.GrayIndex(codes).search(codes[:100], radius)
    want = np.argwhere(np.bitwise_count(codes[:100, None] ^ codes[None]) <= radius)
    assert sorted(zip(a.tolist(), b.tolist())) == [tuple(x) for x in want.tolist()]
    assert near_dup.forest(codes, radius).tolist() == plain_roots(codes, radius)


@pytest.mark.parametrize("cell", [4096, 20])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(near_dup, "CELL", cell)
    codes = some_codes(random.Random(9), 25, 30)
    rows = spark.createDataFrame([(i, int(np.uint64(c).view(np.int64))) for i, c in enumerate(codes)], "node long, fingerprint long")
    roots = {r.node: r.root for r in near_dup.components(near_dup.links(rows, 3)).collect()}
    assert [roots.get(i, i) for i in range(len(codes))] == plain_roots(codes, 3)


def test_long_chains_have_one_root(spark):
    chain = list(range(60))
    random.Random(4).shuffle(chain)
    edges = spark.createDataFrame([(max(x), min(x)) for x in zip(chain, chain[1:])], "a long, b long")
    assert {(r.node, r.root) for r in near_dup.components(edges).collect()} == {(i, 0) for i in range(1, 60)}


def test_copies_odd_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text.upper(), 2), (9, text + " more", 3), (7, None, 4), (8, "", 5), (8, "", 5), (None, text, 6), (1, "other words entirely", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_dup.groups(docs).collect())
    assert got == [(0, 3), (1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 3)]
    assert near_dup.groups(docs.limit(0)).count() == 0
