import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing


def shares(sizes, weights=(5, 2, 1), most=3.0):
    """Water filling, one capped source after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = float(sum(sizes.values())), set(sizes), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        for s in over:
            out[s] = most * sizes[s]
            left -= out[s]
        free -= over
    return out


def corpus(spark, seed=1):
    rng = random.Random(seed)
    rows = []
    for source, n in ((None, 300), ("a", 40), ("b", 2500), ("c", 400), ("é", 900), ("d", 60)):
        rows += [(len(rows) + i, source, "w " * int(rng.lognormvariate(3, 1))) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_targets_and_taken_words(spark):
    rows = mixing.copies(corpus(spark)).collect()
    sizes = {r.source_size: 0 for r in rows}
    by = {}
    for r in rows:
        by.setdefault(r.source_size, []).append(r)
    assert len(by) == len(sizes) == 6
    for group in by.values():
        assert sum(r.size for r in group) == group[0].source_size
        assert sum(r.size * r.copies for r in group) == pytest.approx(group[0].target, rel=0.1)
        assert max(r.copies for r in group) <= 3
    assert sum(g[0].target for g in by.values()) == pytest.approx(sum(by))


def test_targets_follow_water_filling(spark):
    for sizes in ({"a": 10, "b": 500, "c": 90, None: 7}, {"a": 5, "b": 5}, {"x": 0, "y": 9}, {"one": 3}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.targets(rows, (5, 2, 1), 3.0).collect()}
        assert got == pytest.approx(shares(sizes))


def test_reruns_agree_whatever_the_partitions(spark):
    docs = corpus(spark, 2)
    first = {r.doc_id: r.copies for r in mixing.copies(docs).collect()}
    assert first == {r.doc_id: r.copies for r in mixing.copies(docs.repartition(7)).collect()}
    mixed = mixing.mix(docs.withColumnRenamed("doc_id", "id"), key="id")
    assert mixed.count() == sum(first.values())
    assert mixed.columns == ["id", "source", "text", "copy"]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a", ""), (2, "a", "x y")], "doc_id long, source string, text string")
    got = sorted((r.doc_id or 0, r.size, r.copies * r.size) for r in mixing.copies(rows).collect())
    assert [g[:2] for g in got] == [(0, 0), (1, 0), (1, 0), (2, 2)]
    assert mixing.copies(rows.limit(0)).count() == 0


def test_slices_follow_the_number_of_rows(spark, monkeypatch):
    """However finely a size is cut, each source's copies are those of one running sum over its documents."""
    rows = [(i if i % 3 else None, "ab"[i % 7 == 0], f"{i} " + "w " * (i % 4)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for slice_ in (1_000, 20, 1):
        monkeypatch.setattr(mixing, "SLICE", slice_)
        got = mixing.copies(docs).groupBy("source_size", "target").agg(
            F.sum("copies").alias("copies"), F.count("*").alias("rows"), F.min("copies").alias("least"), F.max("copies").alias("most")).collect()
        assert sorted(r.rows for r in got) == [86, 514]
        for r in got:
            rate = r.target / r.source_size
            assert abs(r.copies - r.rows * rate) < 1 and int(rate) <= r.least <= r.most <= int(rate) + 1
