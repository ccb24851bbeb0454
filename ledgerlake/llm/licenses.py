"""License scans by diagonal voting.

Every pair of neighbouring words of every text is joined with the places where known license
phrases and notices have the same pair. Matches of one notice lie on one diagonal: the place
in the text less the place in the notice. Votes are collected per diagonal, and diagonals next
to each other (a word more or less) are merged. A span is a finding if few words differ
and those that tell the license from others are there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import LOWER, UPPER, let, lower_ascii

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_PLACES = 100_000  # word pairs in all templates together, which every executor holds


@dataclass(frozen=True)
class Template:
    """A text to look for. A phrase must stand word for word; a notice may differ a little.

    ``core`` has the parts of a notice, in lower case, that tell its license from others. All must be found,
    the words of each side by side.
    """

    label: str
    text: str
    phrase: bool = False
    core: tuple[str, ...] = ()

    def core_places(self) -> tuple[list[int], list[int]]:
        """Places of the single words of ``core``, and of the word pairs of its longer parts."""
        words = [w for w in re.split(SEPARATORS, self.text.translate(str.maketrans(UPPER, LOWER))) if w]
        single, pairs = [], []
        for part in map(str.split, self.core):
            at = next((i for i in range(len(words)) if words[i:i + len(part)] == part), None)
            if at is None:
                raise ValueError(f"{' '.join(part)!r} is not in the notice {self.text!r}")
            if len(part) == 1:
                single.append(at)
            pairs += range(at, at + len(part) - 1)
        return single, pairs


PHRASES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
)
# Sentences by which texts commonly name their license. One with the conditions of two, as CC BY-NC-SA, gets both labels.
NOTICES = (
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", core=("gnu general", "version 3")),
    Template("apache-2.0", "licensed under the Apache License, Version 2.0", core=("apache", "2 0")),
    Template("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", core=("nc", "4 0")),
    Template("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", core=("sa", "4 0")),
    Template("cc-by-4.0", "licensed under CC BY 4.0", core=("cc by 4 0",)),
    Template("mit", "released under the MIT License", core=("mit",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
                    " and associated documentation files"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                    " provided that the following conditions are met"),
    Template("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", core=("mozilla", "2 0")),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)


def license_words(text: Column) -> Column:
    """Words of lower-cased ``text``: runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def _pairs(words: Column) -> Column:
    """(place, hash) of each word with the next one; the last word has no partner and no row."""
    hashed = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))), lambda x, i: F.struct(
        i.alias("place"), F.xxhash64(x, F.get(h, i + 1)).alias("gram")))
    return let(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def _end(words: Column) -> Column:
    """A closing entry that every text has; its place is the number of words."""
    return F.array(F.struct(F.size(words).alias("place"), F.lit(0).cast("long").alias("gram")))


def _places(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Each template's word pairs: ``template, gram, at``, and ``pairs``, their number."""
    if sum(len(t.text.split()) for t in templates) > MAX_PLACES:
        raise ValueError(f"templates have over {MAX_PLACES} words together; scan them in several groups")
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t.text).alias("text")) for i, t in enumerate(templates)])
    pairs = spark.range(1, numPartitions=1).select(F.inline(rows)).withColumn("pairs", _pairs(license_words(F.col("text"))))
    end = spark.range(1, numPartitions=1).select(F.lit(-1).alias("template"), F.lit(0).cast("long").alias("gram"),
                                                 F.lit(0).alias("at"), F.lit(1).alias("pairs"))
    return pairs.select("template", F.size("pairs").alias("pairs"), F.inline("pairs")).select(
        "template", "gram", F.col("place").alias("at"), "pairs").unionByName(end)


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, coverage: float = 0.8, slack: int = 2,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``n_words`` and ``findings`` in the order of their places.

    A finding has ``label, phrase, start, words, score``: its first word counted from 0, its length in words
    and the share of words that fit. A notice's word fits if it stands beside a neighbour that it has in the notice.
    In a notice, up to ``slack`` words may be inserted, left out or changed, or more if a share of ``coverage`` still fits;
    more than half must fit, and all of its ``core``. Null and empty texts have no words and no findings;
    repeated rows, also of one key, are scanned each for itself.
    """
    spark = docs.sparkSession
    # Rows are numbered first: a number drawn beside the generator would differ per word pair.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key), F.col(text).alias("_text"))
    entries = rows.select("row", key, F.inline(
        let(license_words(F.col("_text")), lambda w: F.concat(_pairs(w), _end(w)))))
    hits = entries.join(F.broadcast(_places(spark, templates)), "gram")
    phrase = F.element_at(F.array(*[F.lit(t.phrase) for t in templates], F.lit(True)), F.col("template") + 1)
    diagonals = hits.groupBy("row", key, "template", "pairs", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.collect_set("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    slack_here = F.when(F.col("template") < 0, F.lit(0)).when(phrase, F.lit(0)).otherwise(F.lit(slack))
    runs = (diagonals
            .withColumn("new", F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > slack_here).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("new").over(order))
            .groupBy("row", key, "template", "pairs", "run")
            .agg(F.sum("votes").alias("votes"), F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"), F.min("first").alias("first"), F.max("last").alias("last")))
    span = F.col("last") - F.col("first") + 2
    longer = F.greatest(F.col("pairs") + 1, span)
    fitting = F.array_union("ats", F.transform("ats", lambda at: at + 1))
    share = F.size(fitting) / longer

    def missing(places: list[list[int]], found: Column) -> Column:
        each = F.array(*[F.array(*map(F.lit, p)).cast("array<int>") for p in [*places, []]])
        return F.size(F.array_except(F.element_at(each, F.col("template") + 1), found))

    single, pairs = zip(*[t.core_places() for t in templates]) if templates else ((), ())
    close = ((longer - F.size(fitting) <= slack) & (share > 0.5)) | (share >= coverage)
    notice = close & (missing(single, fitting) == 0) & (missing(pairs, F.col("ats")) == 0)
    found = runs.where(F.when(F.col("template") < 0, True).when(phrase, F.col("votes") == F.col("pairs")).otherwise(notice))
    labels = F.element_at(F.array(*[F.lit(t.label) for t in templates], F.lit("")), F.col("template") + 1)
    finding = F.when(F.col("template") >= 0, F.struct(
        F.col("first").cast("long").alias("start"), labels.alias("label"), phrase.alias("phrase"),
        span.cast("long").alias("words"), F.least(share, F.lit(1.0)).alias("score")))
    return found.groupBy("row", key).agg(
        F.max(F.when(F.col("template") < 0, F.col("first"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(finding)).alias("findings")).drop("row")
