"""Corpus jobs over a folder of tables; each returns one row per input document, page or conversation."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (chat, decontamination, html_text, language, lexical_search, licenses, mixing, near_dup, pii, quality,
                            repeated_text, url_filter, vector_codes)
from ledgerlake.llm.common import read, stored

# Which sites to take: all of .com but one section, none of two sections of .net.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch or keep, by their URLs."""
    model = url_filter.train(url_filter.seed_urls(spark))
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it is good enough to keep."""
    return quality.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.copies(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan(read(spark, data_dir, "documents"))

    def labels(findings: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["label"]))))

    phrases = F.filter("findings", lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return near_dup.groups(read(spark, data_dir, "documents"), shingle=3, radius=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find(read(spark, data_dir, "documents"))
    # A second parameter of the function would receive places in the array.
    counts = [F.size(F.filter("fixed", lambda x: x["kind"] == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("fixed")), 256).alias("base_sha256"),
                        pii.listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its loss mask.

    ``tokenizer`` is a byte-level tokenizer file; by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    source = chat.tokenizer_source(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for texts, spans in batches:
            rows = []
            for text, loss in zip(texts, spans):
                turns, said = chat.parse(text), chat.loss_text(text, loss)
                rows.append((len(turns), sha("".join(f"{role}\n{body}\n" for role, body in turns)), len(said), sha(said)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    formatted = chat.format_conversations(conversations, source)
    return formatted.select("conv_id", digest("text", "loss_spans").alias("digest"), F.length("text").cast("long").alias(
        "formatted_chars"), F.size("token_ids").cast("long").alias("n_tokens")).select(
        "conv_id", "digest.*", "formatted_chars", "n_tokens")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors and what they lose, also summed over equal labels."""
    found, books = vector_codes.compress(read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    found = stored(found, "codes")
    labels = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that also stand elsewhere."""
    @F.pandas_udf("binary")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(data: bytes | None, runs) -> bytes | None:
            if data is None:
                return None
            edges = [0, *[x for run in runs for x in (run["start"], run["end"])], len(data)]
            return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return pd.Series([rest(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = repeated_text.find(read(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    changed = F.size("repeated") > 0
    kept = F.when(changed, without(F.when(changed, F.col("data")), F.col("repeated"))).otherwise(F.col("data"))
    return found.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeated").cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))
