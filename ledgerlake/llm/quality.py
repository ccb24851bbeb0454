"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares one measure of a text with a cutoff. A cutoff is used only if
labelled good documents prove, by an exact binomial test, that it rejects at most
an agreed share of good documents in its stratum (a class of text lengths).

* The cutoffs of a rule are tested from the loosest to the strictest, and testing
  stops at the first that fails, so the tests along one rule need no correction.
* The error level is divided by the number of rules and strata (Bonferroni), so all
  guarantees hold together with the agreed confidence.
* Among certified cutoffs, the one that best separates good from bad is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import let, split_words, stored

WINDOW = 5


@dataclass(frozen=True)
class Rules:
    """Settings of the certified rules.

    ``measures`` maps a measure to its candidate cutoffs, loosest first; a text is
    rejected if its measure lies above the cutoff. ``length_edges`` are the numbers of
    words at which a new stratum begins. ``false_rejections`` is the largest share of
    good documents that all rules together may reject in a stratum, and ``error`` the
    chance that this fails anywhere.
    """

    measures: tuple[tuple[str, tuple[float, ...]], ...] = (
        ("mark_share", tuple(x / 100 for x in range(60, 4, -5))),
        ("upper_share", tuple(x / 100 for x in range(95, 4, -10))),
        ("dup_line_share", tuple(x / 100 for x in range(95, 24, -10))),
    )
    length_edges: tuple[int, ...] = (50, 400)
    false_rejections: float = 0.03
    error: float = 0.05


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found at least twice."""
    def grams(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def places(gram: Column) -> Column:
        ordered = F.sort_array(F.transform(gram, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"])
                                                | (F.get(s, k + 1)["h"] == x["h"])))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    # The hashes are bound first: a window looks up five of them.
    found = let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda h: let(grams(h), lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g),
                                                         let(places(g), covered))))
    return F.coalesce(F.when(F.size(words) >= WINDOW, found), F.lit(0)).cast("long")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its key, counts and measures; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    counts = let(split_words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    lines = let(F.filter(F.split(body, "\n"), lambda x: _without(x, " \t\x0b\x0c\r") > 0), lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    letters = F.length(F.regexp_replace(body, r"[^\p{L}]+", ""))
    upper = F.length(F.regexp_replace(body, r"[^\p{Lu}]+", ""))
    base = docs.select(
        F.col(key), counts.alias("counts"), lines.alias("lines"),
        _without(body, " \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length(body) - _without(body, "#*$%&|<>")).cast("long").alias("n_symbols"),
        letters.alias("letters"), upper.alias("upper"))
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return base.select(
        key, "counts.n_words", "word_chars", "n_symbols", F.col("lines.dup").alias("n_dup_lines"),
        "counts.n_repeat_words",
        share(F.col("word_chars") - F.col("letters"), F.col("word_chars")).alias("mark_share"),
        share(F.col("upper"), F.col("letters")).alias("upper_share"),
        share(F.col("lines.dup"), F.col("lines.n")).alias("dup_line_share"))


def _stratum(edges: tuple[int, ...]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col("n_words") >= e).cast("int") for e in edges], F.lit(0))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``.

    Terms are summed as logarithms, so large ``n`` do not underflow.
    """
    odds = log(p / (1 - p))
    start = F.struct((n * log(1 - p)).alias("term"), (n * log(1 - p)).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log(n - j + 1) - F.log(j.cast("double")) + odds
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.least(F.exp(F.aggregate(steps, start, add)["total"]), F.lit(1.0))


def certified_cutoffs(measures: DataFrame, labels: DataFrame, rules: Rules,
                      key: str = "doc_id", good: str = "quality") -> DataFrame:
    """The cutoff of every stratum and rule that has one: ``stratum, rule, cutoff``.

    ``labels`` gives documents a 1 (good) or 0 (bad) in column ``good``; rows with other
    values are left out. The result has at most one row per stratum and rule.
    """
    marks = labels.select(F.col(key), F.col(good).alias("good")).where("good in (0, 1)").dropDuplicates()
    held = measures.join(marks, key).withColumn("stratum", _stratum(rules.length_edges))
    # A text fails the strictest cutoffs first: ``fails`` counts how many it fails.
    fails = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(len(cuts)).alias("steps"),
                 reduce(lambda a, b: a + b, [(F.col(name) > c).cast("int") for c in cuts]).alias("fails"))
        for name, cuts in rules.measures]))
    counts = (held.select("stratum", "good", fails.alias("x")).select("stratum", "good", "x.*")
              .groupBy("stratum", "rule", "steps", "fails")
              .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    steps = (counts.select("stratum", "rule", "good", "bad", "fails", F.explode(F.sequence(F.lit(1), "steps")).alias("step"))
             # step 1 is the loosest cutoff; a text that fails f of s cutoffs fails the last f.
             .withColumn("out", F.col("fails") > F.element_at(F.create_map(*[
                 y for name, cuts in rules.measures for y in (F.lit(name), F.lit(len(cuts)))]), F.col("rule")) - F.col("step"))
             .groupBy("stratum", "rule", "step")
             .agg(F.sum("good").alias("n"), F.sum("bad").alias("n_bad"),
                  F.sum(F.when(F.col("out"), F.col("good")).otherwise(0)).alias("k"),
                  F.sum(F.when(F.col("out"), F.col("bad")).otherwise(0)).alias("k_bad")))
    risk = rules.false_rejections / len(rules.measures)
    level = rules.error / (len(rules.measures) * (len(rules.length_edges) + 1))
    proven = F.when(F.col("k") <= F.col("n") * risk, binomial_tail(F.col("n"), F.col("k"), risk) <= level).otherwise(False)
    order = Window.partitionBy("stratum", "rule").orderBy("step")
    gain = F.col("k_bad") / F.greatest(F.col("n_bad"), F.lit(1)) - F.col("k") / F.greatest(F.col("n"), F.lit(1))
    cutoff = F.create_map(*[y for name, cuts in rules.measures
                            for y in (F.lit(name), F.array(*[F.lit(c) for c in cuts]))])
    return (steps.withColumn("proven", F.min(proven).over(order)).where("proven and k_bad > 0")
            .groupBy("stratum", "rule").agg(F.max_by("step", F.struct(gain, -F.col("step"))).alias("step"))
            .select("stratum", "rule", F.element_at(F.element_at(cutoff, F.col("rule")), F.col("step")).alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, rules: Rules = Rules(), key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Counts of every document, whether it fails the fixed checks, and whether it is kept.

    The fixed checks reject texts under ten words and texts with over a fifth of their words
    in repeated windows. A stratum without enough labelled documents to certify a cutoff
    gets none. Null and empty texts have no words and fail; repeated rows are judged alike;
    without labels, only the fixed checks act. ``failed_rules`` names the rules broken.
    """
    measures = stored(measured(docs, key, text), "measures")
    # At most one row per stratum and rule.
    cuts = certified_cutoffs(measures, labels, rules, key).collect()
    broken = [F.when((_stratum(rules.length_edges) == c["stratum"]) & (F.col(c["rule"]) > c["cutoff"]), F.lit(c["rule"]))
              for c in sorted(cuts)]
    return (measures
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("failed_rules", F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
