"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are learned in rounds: all vectors are assigned to their nearest entries, and every entry moves to the mean of
its vectors. Spark sums the vectors of each entry, so only one row per entry and dimension reaches the driver.

The nearest entry is found with a geometric near-neighbour access tree. A node has a few entries as split points,
and every other entry lies beneath the nearest of them. The node knows between which distances from each split point the
entries beneath another lie, so the distances of a vector to the split points rule out whole subtrees. These
limits are rounded outwards and only what is strictly farther is ruled out; distances that decide are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

SPLITS = 12  # split points of a node
LEAF = 16  # entries that are compared without further splitting
CHUNK = 2048  # vectors that go down the tree together, which bounds the memory
NONE = np.iinfo(np.int64).max
SLACK = 1e-12  # more than any rounding of a distance


@dataclass(frozen=True)
class Settings:
    """Components are counted in steps of 1 / ``scale``; vectors are cut into ``parts``, each with a codebook of up to
    ``entries`` that is improved in ``rounds``."""

    scale: int = 1024
    parts: int = 4
    entries: int = 256
    rounds: int = 4


def squares(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every vector from every entry."""
    return ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)


class Node:
    """Some entries of a codebook, given by their ``numbers``."""

    def __init__(self, book: np.ndarray, numbers: np.ndarray):
        self.entries, self.numbers, self.below = book[numbers], numbers, []
        if len(numbers) <= LEAF:
            return
        chosen, apart = [0], squares(self.entries, self.entries[:1])[:, 0]
        while len(chosen) < SPLITS:  # each split point is far from those before it
            apart[chosen] = -1
            chosen.append(int(np.argmax(apart)))
            apart = np.minimum(apart, squares(self.entries, self.entries[chosen[-1:]])[:, 0])
        rest = np.setdiff1d(np.arange(len(numbers)), chosen)
        distances = np.sqrt(squares(self.entries[rest], self.entries[chosen]))
        side = np.argmin(distances, axis=1)
        for split in np.unique(side):
            within = distances[side == split]
            self.below.append((int(split), within.min(axis=0) * (1 - SLACK), within.max(axis=0) * (1 + SLACK), Node(book, numbers[rest[side == split]])))
        self.entries, self.numbers = self.entries[chosen], numbers[chosen]

    def search(self, vectors: np.ndarray, rows: np.ndarray, error: np.ndarray, code: np.ndarray) -> None:
        """Lower ``error`` and ``code`` of ``rows`` to the nearest entry here, and to the smallest number of equally near ones."""
        exact = squares(vectors[rows], self.entries)
        least = exact.min(axis=1)
        number = np.where(exact == least[:, None], self.numbers, NONE).min(axis=1)
        better = (least < error[rows]) | (least == error[rows]) & (number < code[rows])
        error[rows[better]], code[rows[better]] = least[better], number[better]
        if not self.below:
            return
        distances, closest = np.sqrt(exact), np.argmin(exact, axis=1)
        for near in (True, False):  # the subtree of the nearest split point first, which lowers the error for the others
            for split, low, high, node in self.below:
                reach = np.sqrt(error[rows]) * (1 + SLACK)
                open_ = ((closest == split) == near) & ((distances * (1 - SLACK) <= high + reach[:, None]) & (
                    distances * (1 + SLACK) >= low - reach[:, None])).all(axis=1)
                if open_.any():
                    node.search(vectors, rows[open_], error, code)


def nearest(root: Node, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector the number of its nearest entry and the squared distance; of equally near entries the first."""
    error, code = np.full(len(vectors), NONE), np.full(len(vectors), NONE)
    for start in range(0, len(vectors), CHUNK):
        root.search(vectors, np.arange(start, min(start + CHUNK, len(vectors))), error, code)
    return code, error


def steps(vectors: DataFrame, settings: Settings = Settings(), vector: str = "embedding") -> DataFrame:
    """``vectors`` with the vector in whole steps, rounded down.

    Rows go whose vector is null or empty, or holds null, a non-finite value or one so large that squared distances
    wouldn't fit 64 bits (2^30 / scale over the root of the number of components).
    """
    value = F.col(vector)
    limit = F.lit(float(2**30 / settings.scale)) / F.sqrt(F.size(value))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < limit))
    return vectors.where(value.isNotNull() & (F.size(value) > 0)).where(F.coalesce(usable, F.lit(False))).withColumn(
        vector, F.transform(value, lambda x: F.floor(x.cast("double") * settings.scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cut(matrix: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(matrix, parts, axis=1)


def learn(whole: DataFrame, settings: Settings = Settings(), key: str = "vec_id", vector: str = "embedding") -> list[np.ndarray]:
    """One codebook per part, from vectors in whole steps and of one length.

    The codebooks start from the rows with the smallest keys (of equal keys, the smallest vectors); an entry that no vector
    is nearest to stays as it is.
    """
    first = whole.select(vector).orderBy(F.asc_nulls_last(key), vector).limit(settings.entries).collect()
    books = _cut(np.array([r[0] for r in first], dtype=np.int64), settings.parts)

    def add(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        trees = [Node(b, np.arange(len(b))) for b in books]
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), dtype=np.int64) for b in books]
        for batch in batches:
            for part, vectors in enumerate(_cut(_matrix(batch[0]), settings.parts)):
                codes, _ = nearest(trees[part], vectors)
                np.add.at(sums[part], codes, vectors)
                counts[part] += np.bincount(codes, minlength=len(counts[part]))
        for part, total in enumerate(sums):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place), pa.array(total.ravel()),
                                              pa.array(counts[part][entry])], ["part", "entry", "place", "total", "n"])

    for _ in range(settings.rounds):
        sums = whole.select(vector).mapInArrow(partial(add, books=books), "part long, entry long, place long, total long, n long")
        books = [b.copy() for b in books]
        for part, entry, place, total, n in sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).where("sum(n) > 0").collect():
            books[part][entry, place] = total // n
    return books


def encode(whole: DataFrame, books: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """``whole`` with the vector replaced by ``codes``, an entry number per part, and ``error``, the squared distance from these entries."""
    @F.pandas_udf("codes array<int>, error long")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = [Node(b, np.arange(len(b))) for b in books]
        for batch in batches:
            found = [nearest(tree, part) for tree, part in zip(trees, _cut(np.array(batch.tolist(), dtype=np.int64), len(trees)))] if len(batch) else []
            yield pd.DataFrame({"codes": list(np.stack([c for c, _ in found], axis=1)) if found else [],
                                "error": sum(e for _, e in found) if found else []})

    kept = [c for c in whole.columns if c not in (vector, "codes", "error")]
    return whole.select(*kept, assign.asNondeterministic()(F.col(vector)).alias("_found")).select(*kept, "_found.*")


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components of the codebooks in order."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, settings: Settings = Settings(), key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """All other columns of ``vectors`` with ``codes`` and ``error``, and the codebooks.

    Left out are the rows that ``steps`` leaves out, and those whose vector has another length than that of the row with
    the smallest key. If the length can't be divided by the number of parts, the first parts are longer by one. Repeated rows are
    encoded each. Columns named ``codes`` or ``error`` are replaced. Without a usable vector there are no rows and no codebooks.
    """
    whole = steps(vectors, settings, vector)
    first = whole.select(F.size(vector)).orderBy(F.asc_nulls_last(key), vector).head()
    if first is None:
        kept = [c for c in vectors.columns if c not in (vector, "codes", "error")]
        return whole.select(*kept, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    whole = stored(whole.where(F.size(vector) == first[0]), "vectors")
    books = learn(whole, settings, key, vector)
    return encode(whole, books, vector), books
