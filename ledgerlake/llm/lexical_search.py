"""Rank all documents of a corpus for short texts, by the words they share.

A document is a sparse vector with one weight for each of its terms, and its score for an item is the sum over
the item's terms: an inner product. Tasks gather documents into blocks and build a ball tree over each. A ball is the
centre of its documents and the radius around it, which bound the score of everything within. The search goes
to the ball with the highest bound first and stops when no bound reaches the documents already found. Bounds are
rounded up and scores are exact integers, so the ranking is that of comparing everything.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil, floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlake.llm.common import stored

# Letters and digits are lower-cased and kept, as are bytes of characters beyond ASCII; the rest separates terms.
TABLE = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
ITEM_CHARS = 1 << 23  # characters of items that are searched in one pass, which bounds what each task holds
BLOCK_ROWS, BLOCK_TERMS = 4096, 1 << 21  # a tree's documents, and the terms in them
LEAF = 48  # documents in a ball without smaller balls
SLICES = 64


def terms(text: str | None) -> list[bytes]:
    """The maximal runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TABLE).split()


@dataclass
class Rows:
    """Sparse vectors: row i has ``values`` at ``columns`` from ``starts[i]`` up to the next start. No row is empty."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.columns], self.starts)

    def take(self, rows: np.ndarray) -> Rows:
        ends = np.append(self.starts[1:], len(self.columns))
        sizes = ends[rows] - self.starts[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Rows(starts, self.columns[at], self.values[at])


class Ball:
    """Documents within ``radius`` of a centre, in two smaller balls or, in a leaf, as rows."""

    def __init__(self, rows: Rows, numbers: np.ndarray, width: int):
        count = len(numbers)
        centre = np.bincount(rows.columns, rows.values, width) / count
        self.columns = np.flatnonzero(centre)
        self.centre = centre[self.columns]
        lengths = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts)
        own = self.centre @ self.centre
        apart = lengths - 2 * rows.dot(centre) + own
        # What rounding may have taken off is far below this share of the lengths.
        self.radius = sqrt(np.max(np.maximum(apart, 0) + 1e-9 * (lengths + own)))
        self.halves, self.rows, self.numbers = (), rows, numbers
        if count > LEAF:
            first = self._far(rows, lengths, int(np.argmax(apart)), width)
            second = self._far(rows, lengths, int(np.argmax(first)), width)
            side = np.argsort(first - second, kind="stable")
            self.halves = tuple(Ball(rows.take(part), numbers[part], width) for part in (side[:count // 2], side[count // 2:]))
            self.rows = None

    @staticmethod
    def _far(rows: Rows, lengths: np.ndarray, row: int, width: int) -> np.ndarray:
        """Squared distance of every row from one of them."""
        one, dense = rows.take(np.array([row])), np.zeros(width)
        dense[one.columns] = one.values
        return lengths - 2 * rows.dot(dense) + lengths[row]

    def bound(self, wanted: np.ndarray, size: int) -> float:
        """No document within scores more for an item of ``size`` terms, which are 1 in ``wanted``."""
        return (wanted[self.columns] @ self.centre + sqrt(size) * self.radius) * (1 + 1e-9) + 1


class Best:
    """The best documents so far: highest score first, then smallest key, then rows without a key."""

    def __init__(self, top: int):
        self.top, self.found = top, []

    @property
    def least(self) -> int:
        """The score that a further document needs."""
        return self.found[-1][0] if len(self.found) == self.top else 1

    def add(self, scores: np.ndarray, key_of: Callable[[int], object]) -> None:
        self.found += [(int(scores[i]), key_of(i)) for i in np.flatnonzero(scores >= self.least)]
        self.found = sorted(self.found, key=lambda x: (-x[0], x[1] is None, x[1]))[:self.top]


def search(root: Ball, wanted: np.ndarray, size: int, keys: list, best: Best) -> None:
    """Add to ``best`` what the tree holds for the item whose terms are 1 in ``wanted``."""
    counted, waiting, turn = wanted.astype(np.int64), [(-root.bound(wanted, size), 0, root)], 0
    while waiting and -waiting[0][0] >= best.least:
        ball = heappop(waiting)[2]
        if ball.rows is not None:
            best.add(ball.rows.dot(counted), lambda i, b=ball: keys[b.numbers[i]])
        for half in ball.halves:
            turn += 1
            if (bound := half.bound(wanted, size)) >= best.least:
                heappush(waiting, (-bound, turn, half))


def saturation(counts: np.ndarray, size: int, documents: int, length: int) -> np.ndarray:
    """What a term's occurrences count for, less in long documents and ever less for each further one."""
    norm = 10 + 90 * size * documents // length
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> Iterator[tuple[list, np.ndarray, Ball]]:
    """Trees over the documents of ``key, n, terms, counts``: keys, the terms that the tree's columns stand for, and the tree."""
    keys, names, values, held = [], [], [], 0

    def tree() -> tuple[list, np.ndarray, Ball]:
        own, columns = np.unique(np.concatenate(names), return_inverse=True)
        sizes = np.array([len(v) for v in values])
        return keys, own, Ball(Rows(np.cumsum(sizes) - sizes, columns, np.concatenate(values)), np.arange(len(keys)), len(own))

    for batch in batches:
        for key, size, in_doc, counts in zip(batch["key"].to_pylist(), batch["n"].to_pylist(), batch["terms"], batch["counts"]):
            keys.append(key)
            names.append(in_doc.values.to_numpy(zero_copy_only=False))
            values.append(weights[names[-1]] * saturation(counts.values.to_numpy(zero_copy_only=False), size, documents, length))
            held += len(names[-1])
            if len(keys) == BLOCK_ROWS or held >= BLOCK_TERMS:
                yield tree()
                keys, names, values, held = [], [], [], 0
    if keys:
        yield tree()


def _pass(rows: DataFrame, items: dict[str, list[bytes]], top: int, key_type: str) -> DataFrame:
    """``digest, key, score`` of each task's best rows for each item; ``rows`` has ``key`` and ``text``."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    queries = {digest: np.array(sorted(vocabulary[t] for t in set(own))) for digest, own in items.items() if own}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, counts = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py())
                known = {vocabulary[t]: n for t, n in Counter(found).items() if t in vocabulary}
                sizes.append(len(found))
                names.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(names, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["key", "n", "terms", "counts"])

    counted = stored(rows.mapInArrow(count, f"key {key_type}, n long, terms array<int>, counts array<long>"), "terms")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).head()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)

    key_arrow = to_arrow_type(counted.schema["key"].dataType)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {digest: Best(top) for digest in queries}
        for keys, names, root in blocks(batches, weights, documents, length):
            for digest, own in queries.items():
                at = np.minimum(np.searchsorted(names, own), len(names) - 1)
                wanted = np.zeros(len(names))
                wanted[at[names[at] == own]] = 1
                search(root, wanted, len(own), keys, best[digest])
        for digest, b in best.items():
            if b.found:
                scores, keys = zip(*b.found)
                yield pa.RecordBatch.from_arrays([pa.array([digest] * len(keys)), pa.array(keys, key_arrow), pa.array(scores, pa.int64())],
                                                 ["digest", "key", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(rank, f"digest string, key {key_type}, score long")


def ranked(docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text") -> DataFrame:
    """The ``top`` documents for every item: ``item, rank, key, score``, with ranks from 1.

    Rare terms count more, and a term counts less the longer the document. Only scores above 0 are ranked; of equal scores
    the smallest key comes first, and rows without a key come last. Every row of ``docs`` is a document of its own,
    also if it repeats another; repeated items each get their ranking. Items and documents that are null or
    without terms have no rows. Other columns are ignored. Items are searched in passes of about ``ITEM_CHARS`` characters.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    named = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null").withColumn("digest", F.sha2("text", 256))
    texts = named.select("digest", "text").distinct()
    passes = max(1, ceil((texts.agg(F.sum(F.length("text"))).head()[0] or 0) / ITEM_CHARS))
    found = None
    for number in range(passes):
        some = texts.where(F.pmod(F.xxhash64("digest"), F.lit(passes)) == number).collect()
        hits = _pass(rows, {r.digest: terms(r.text) for r in some}, top, docs.schema[key].dataType.simpleString())
        found = hits if found is None else found.unionByName(hits)
    found = found.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(SLICES)))
    for group in (["digest", "slice"], ["digest"]):  # what many tasks found for one item is first cut down in slices
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("key"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return named.select("item", "digest").join(found, "digest").select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
