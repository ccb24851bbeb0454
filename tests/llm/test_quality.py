import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm import quality

TEXTS = [None, "", " \n\t ", "one", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n \n \nx y", "### $$$ a*b <c>|%",
         "été\u00a0où là\x0bq\rz", "a b c d e f " * 3 + "\n" + "UP! " * 40, "word " * 30_000]


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_loops(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["a ", "b ", "c\n", "d\t"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in quality.measured(rows).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0, 0.1), (10, 3, 0.1), (400, 7, 0.02), (90_000, 850, 0.01), (5, 5, 0.3), (0, 0, 0.1)]
    for n, k, p in cases:
        want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                            + j * math.log(p) + (n - j) * math.log(1 - p)) for j in range(k + 1))
        row = spark.createDataFrame([(n, k)], "n long, k long")
        assert abs(row.select(quality.binomial_tail(F.col("n"), F.col("k"), p)).head()[0] - want) < 1e-8


def _labelled(spark, good, bad):
    clean = "Plain words follow each other here and there, as they do in ordinary texts about number {}."
    texts = [(i, clean.format(i), 1) for i in range(good)]
    texts += [(good + i, "### buy$$$ now*** %%% cheap### stuff$$$ here*** and%%% there### {}$$$ !!! ***".format(i), 0) for i in range(bad)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    return rows.select("doc_id", "text"), rows.select("doc_id", "quality")


def test_enough_labels_certify_a_cutoff_that_parts_good_from_bad(spark):
    docs, labels = _labelled(spark, 700, 60)
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert kept == set(range(700))


def test_few_labels_certify_nothing(spark):
    docs, labels = _labelled(spark, 40, 20)
    assert quality.judge(docs, labels).where("kept").count() == 60


def test_null_labels_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (None, "x " * 12, "c")], "doc_id long, text string, n_words string")
    labels = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "doc_id long, quality int")
    got = sorted((r.doc_id or 0, r.kept) for r in quality.judge(docs, labels).collect())
    assert got == [(0, False), (1, False), (1, False)]
    assert quality.judge(docs.limit(0), labels.limit(0)).count() == 0
