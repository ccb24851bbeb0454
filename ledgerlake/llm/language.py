"""Language identification by the nearest of several centroids per language.

A text is a vector of its letters' n-grams, weighted by TF-IDF and scaled to length 1. Every
language has a few centroids, clustered from a sample of its texts, and a text gets the
language of the centroid with the largest cosine. A text that is farther from all of
them than short pieces of known text ever are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 1 << 13
SLICES = 64
HELD = 256
UNKNOWN = "und"
# ASCII other than letters separates words; bytes of other characters stay.
TABLE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class Settings:
    """``sample``: labelled texts per language from which centroids are clustered; ``clusters``: centroids per
    language; ``piece_words``: length of the pieces of all these texts that set the limit of rejection, which is ``margin`` times the cosine
    that all but a share of ``rejected`` of them reach."""

    sample: int = 500
    clusters: int = 3
    rounds: int = 8
    piece_words: int = 3
    rejected: float = 0.001
    margin: float = 0.5


@dataclass(frozen=True)
class Model:
    """What ``fit`` learned: centroids are rows of length 1, with their languages and rejection limits."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def buckets(grams: np.ndarray, n: int) -> np.ndarray:
    """The hash bucket of each run of ``n`` bytes."""
    return (grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(19)


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the runs of two to four bytes in the lower-cased words of ``text``."""
    words = text.lower().encode("utf-8", "replace").translate(TABLE).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    counts, grams = np.zeros(DIMENSIONS, dtype=np.int64), data
    if not words:
        return counts
    for n in (2, 3, 4):
        grams = (grams[:-1] << np.uint32(8)) | data[n - 1:]
        counts += np.bincount(buckets(grams, n), minlength=DIMENSIONS)
    return counts


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """One TF-IDF row of length 1 per text; a text without letters is all zeros."""
    out = np.empty((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in zip(out, texts):
        row[:] = np.sqrt(ngram_counts(text)) * idf
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


def nearness(texts: list[str], idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Cosine of every text with every centroid, with few vectors in memory at a time."""
    parts = [vectors(texts[i:i + HELD], idf) @ centroids.T for i in range(0, len(texts), HELD)]
    return np.concatenate([np.zeros((0, len(centroids)), dtype=np.float32), *parts])


def piece_nearness(text: str, words: int, idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The largest cosine of every run of ``words`` words of ``text`` that has letters; only n-grams that occur are held."""
    split, out = text.split(), [np.zeros(0)]
    for start in range(0, len(split), HELD * words):
        some = split[start:start + HELD * words]
        pieces = [" ".join(some[i:i + words]).lower().encode("utf-8", "replace").translate(TABLE).split() for i in range(0, len(some), words)]
        if not (parts := [b" " + b" ".join(p) + b" " for p in pieces if p]):
            continue
        grams = data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
        owner, places = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), []
        for n in (2, 3, 4):
            grams = (grams[:-1] << np.uint32(8)) | data[n - 1:]
            within = owner[n - 1:] == owner[:1 - n]
            places.append(owner[n - 1:][within] * DIMENSIONS + buckets(grams[within], n))
        places, counts = np.unique(np.concatenate(places), return_counts=True)
        piece, bucket = np.divmod(places, DIMENSIONS)
        weights = np.sqrt(counts) * idf[bucket]
        cosines = [np.bincount(piece, weights * c[bucket]) for c in centroids]
        out.append(np.max(cosines, axis=0) / np.sqrt(np.bincount(piece, weights ** 2)))
    return np.concatenate(out)


def inverse_frequencies(texts: DataFrame, text: str = "text") -> np.ndarray:
    """IDF of every n-gram bucket over all rows; only the summed vector reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in batches:
            for value in batch["text"]:
                total += ngram_counts(value) > 0
                rows += 1
        yield pd.DataFrame({"bucket": np.append(np.arange(DIMENSIONS), -1), "n": np.append(total, rows)})

    parts = texts.select(F.col(text).alias("text")).where("text is not null").mapInPandas(count, "bucket int, n long")
    sums = {r.bucket: r.n for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    found = np.array([sums.get(i, 0) for i in range(DIMENSIONS)])
    return np.log((1 + sums.get(-1, 0)) / (1 + found)) + 0.1


def cluster(rows: np.ndarray, clusters: int, rounds: int) -> np.ndarray:
    """Centroids of length 1 by k-means on cosines, started from rows far from each other."""
    chosen = [rows.mean(axis=0)]
    for _ in range(min(clusters, len(rows))):
        chosen.append(rows[np.argmin(np.max(rows @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen[1:])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(labelled: DataFrame, settings: Settings = Settings(), key: str = "doc_id", text: str = "text",
        lang: str = "lang") -> Model:
    """Learn from rows with a text and a language.

    N-gram frequencies come from all rows. Centroids come from ``settings.sample`` texts per language,
    those with the smallest hashes of their keys (repeated rows count once), and each language is clustered in a task of its own. The model holds ``clusters`` vectors
    per language. Rows without a key, text or language are left out; without any row the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    idf = inverse_frequencies(rows)
    chosen = rows.select("key", "lang", "hash").distinct().withColumn("slice", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(SLICES)))
    # Keys only, at most ``sample`` per language. A common language is first cut down slice by slice.
    for group in (["lang", "slice"], ["lang"]):
        by_hash = Window.partitionBy(*group).orderBy(F.xxhash64("key"), "key", "hash")
        chosen = chosen.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= settings.sample)
    chosen = chosen.select("key", "lang", "hash")
    sample = rows.join(F.broadcast(chosen), ["key", "lang", "hash"]).groupBy("key", "lang", "hash").agg(F.first("text").alias("text"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        texts = list(group.sort_values(["key", "hash"])["text"])
        whole = vectors(texts, idf)
        whole = whole[np.linalg.norm(whole, axis=1) > 0.5]
        if not len(whole):
            return pd.DataFrame({"lang": [], "centroid": [], "floor": []})
        centroids = cluster(whole, settings.clusters, settings.rounds)
        reached = np.concatenate([piece_nearness(t, settings.piece_words, idf, centroids) for t in texts])
        floor = settings.margin * np.quantile(reached[reached > 0], settings.rejected) if (reached > 0).any() else 0.0
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centroids), "floor": float(floor)})

    learned = sorted(sample.groupBy("lang").applyInPandas(learn, "lang string, centroid array<float>, floor double").collect())
    return Model(idf, [r.lang for r in learned], np.array([r.centroid for r in learned], dtype=np.float32).reshape(-1, DIMENSIONS),
                 np.array([r.floor for r in learned]))


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the largest cosine, 0 to 1) and ``rejected`` to every row.

    A null text, or one without a letter, has language ``und``, score 0 and is rejected, as is every text if the
    model knows no language. Other rejected texts keep the nearest language. Existing columns of these names are replaced.
    """
    def label(texts: list[str | None]) -> pd.DataFrame:
        lang, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        known = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
        if known:
            likeness = nearness([texts[i] for i in known], model.idf, model.centroids)
            best = np.argmax(likeness, axis=1)
            score[known] = np.clip(likeness[np.arange(len(known)), best], 0, 1)
            rejected[known] = score[known] < model.floors[best]
            for i, b in zip(known, best):
                lang[i] = model.languages[b]
        return pd.DataFrame({"lang_pred": lang, "score": score, "rejected": rejected})

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def guess(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield label(list(texts))

    # Only a nondeterministic function is sure to run once for its three results.
    guess = guess.asNondeterministic()
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*kept, guess(F.col(text)).alias("_guess")).select(*kept, "_guess.*")
