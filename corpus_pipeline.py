"""Prepare a text corpus: identify languages, drop copies and benchmark passages, mask personal data, mix sources.

``run`` applies the stages to a folder's ``documents``. Each stage's result is written to the shared
folder before the next one reads it. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, language, mixing, near_dup, pii
from ledgerlake.llm.common import read, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no known language and fills in missing languages. Without any labelled text, all stay as they are."""
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = language.predict(docs, model).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by their own numbers, so different texts with one id both stay. Of rows without an id, or with the same, any may stand
    for their group.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_dup.groups(rows, shingle=3, radius=3, key="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also those without an id: rows are matched by a digest of the text."""
    marked = docs.withColumn("_digest", F.md5("text"))
    leaks = decontamination.leaks(marked, read(spark, sf_dir, "benchmark"), key="_digest")
    return marked.join(leaks.select("_digest"), "_digest", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters again."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until each source has its share of words."""
    return mixing.mix(docs)


STAGES = [
    ("language", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
