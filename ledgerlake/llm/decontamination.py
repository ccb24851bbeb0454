"""Find passages of benchmark items in a corpus.

For each item, windows of the item's own length slide over every text. A text shorter than the item is one window, which is
compared exactly if it can be similar enough.

The corpus is read once, however many items there are. Each item has a few rare word shingles, its anchors, so many that a window without
any of them can't be similar enough. A bitmap of all anchors picks the texts that may hold one, and a join tells which items each of
these texts is compared with:

1. Windows that share no word shingle with these items cannot resemble one and are passed over.
2. The others get a SimHash of their shingles. Its four 16-bit blocks are looked up in a table of
   the blocks near those of the items of this length: two fingerprints within the radius
   differ in at most a quarter of it on one block, so none is missed.
3. For what remains, the exact similarity is computed: shared over all shingles, each weighted by how
   often it occurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

BLOCKS = 4
STRETCH = 4096  # windows that are fingerprinted together start within so many words
ITEMS = 100  # items that a text is compared with at once
BITS = 27  # the bitmap of anchors has 2**BITS bits, 16 MB
TABLE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


@dataclass(frozen=True)
class Search:
    """Words per shingle, least similarity of a finding, and bits in which fingerprints of candidates may differ.

    Texts at the least similarity of 0.8 differ in about ten bits.
    """

    shingle: int = 5
    similarity: float = 0.8
    radius: int = 19


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """A 64-bit hash of every run of ``shingle`` words, which are lower-cased runs of letters and digits."""
    words = (text or "").lower().encode("utf-8", "replace").translate(TABLE).split()
    if len(words) < shingle:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    hashes = np.zeros(len(words) - shingle + 1, dtype=np.uint64)
    for i in range(shingle):
        hashes = hashes * MIX[0] + each[i:i + len(hashes)]
    hashes = (hashes ^ (hashes >> np.uint64(30))) * MIX[1]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * MIX[2]
    return hashes ^ (hashes >> np.uint64(31))


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    majority = 2 * (sums[starts + size] - sums[starts]) > size
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemIndex:
    """Benchmark items of one shingle length, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]], search: Search):
        self.search = search
        self.by_size: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
        codes, known = defaultdict(list), [np.zeros(0, dtype=np.uint64)]
        for number, text in items:
            if size := len(hashes := shingle_hashes(text, search.shingle)):
                self.by_size[size].append((number, Counter(hashes.tolist())))
                codes[size].append(window_fingerprints(hashes, np.zeros(1, dtype=int), size)[0])
                known.append(hashes)
        self.known = np.unique(np.concatenate(known))
        self.codes = {size: np.array(c, dtype=np.uint64) for size, c in codes.items()}
        self.tables: dict[int, np.ndarray] = {}

    def near(self, size: int) -> np.ndarray:
        """For each block, whether a value is within the radius' share of an item's block."""
        if size not in self.tables:
            values, table = np.arange(1 << 16, dtype=np.uint16), np.zeros((BLOCKS, 1 << 16), dtype=bool)
            for code in self.codes[size]:
                for i, block in enumerate(np.array([code]).view(np.uint16)):
                    table[i] |= np.bitwise_count(values ^ block) <= self.search.radius // BLOCKS
            self.tables[size] = table
        return self.tables[size]

    def find(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """The best window of every item found: item, first word, words and similarity."""
        hashes = shingle_hashes(text, self.search.shingle)
        if not len(hashes) or not len(self.known):
            return []
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        shared = np.flatnonzero(self.known[at] == hashes)
        if not len(shared):
            return []
        found = []
        for size, items in self.by_size.items():
            if size > len(hashes):
                found += self._compare_whole(hashes, len(shared), size, items)
                continue
            # Window starts from which a shared shingle is reached.
            edges = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(edges, np.maximum(shared - size + 1, 0), 1)
            np.add.at(edges, shared + 1, -1)
            starts = np.flatnonzero(np.cumsum(edges)[:len(hashes) - size + 1])
            # Starts that lie far apart are fingerprinted apart, without what is between them.
            for some in np.split(starts, np.flatnonzero(np.diff(starts // STRETCH)) + 1):
                found += self._verify(hashes, some, size, items)
        best: dict[int, tuple[float, int, int]] = {}
        for number, start, size, score in found:
            best[number] = max(best.get(number, (0.0, 0, 0)), (score, -start, size))
        return [(n, -s, size + self.search.shingle - 1, score) for n, (score, s, size) in best.items()]

    def _compare_whole(self, hashes: np.ndarray, shared: int, size: int, items: list) -> Iterator[tuple[int, int, int, float]]:
        """Items of ``size`` shingles that a shorter text resembles, of whose shingles ``shared`` are in any item."""
        total = len(hashes) + size
        if shared / (total - shared) < self.search.similarity:
            return
        have = Counter(hashes.tolist())
        for number, weights in items:
            both = (have & weights).total()
            if (score := both / (total - both)) >= self.search.similarity:
                yield number, 0, len(hashes), score

    def _verify(self, hashes: np.ndarray, starts: np.ndarray, size: int, items: list) -> Iterator[tuple[int, int, int, float]]:
        if not len(starts):
            return
        low = starts[0]
        codes = window_fingerprints(hashes[low:starts[-1] + size], starts - low, size)
        blocks = codes.view(np.uint16).reshape(-1, BLOCKS)
        near = np.flatnonzero(self.near(size)[np.arange(BLOCKS), blocks].any(axis=1))
        for (number, weights), code in zip(items, self.codes[size]):
            for i in near[np.bitwise_count(codes[near] ^ code) <= self.search.radius]:
                both = (Counter(hashes[starts[i]:starts[i] + size].tolist()) & weights).total()
                if (score := both / (2 * size - both)) >= self.search.similarity:
                    yield number, int(starts[i]), size, score


@lru_cache(maxsize=4)
def item_index(items: tuple[tuple[int, str], ...], search: Search) -> ItemIndex:
    """An index of (number, text); neighbouring texts often need the same one."""
    return ItemIndex(list(items), search)


def item_anchors(items: DataFrame, search: Search) -> DataFrame:
    """``number, gram``: shingles of each item, of which every window that is similar enough has at least one.

    Such a window has a share of ``search.similarity`` of the item's shingles or more, so it can't lack more than the rest. The shingles that the
    fewest items have are taken.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, text in zip(batch["number"], batch["text"]):
                grams, uses = np.unique(shingle_hashes(text, search.shingle).view(np.int64), return_counts=True)
                yield pd.DataFrame({"number": number, "gram": grams, "uses": uses})

    grams = stored(items.mapInPandas(count, "number long, gram long, uses long"), "item-shingles")
    item = Window.partitionBy("number")
    before = F.sum("uses").over(item.orderBy("items", "gram")) - F.col("uses")
    spare = F.sum("uses").over(item) * (1 - search.similarity) + 1e-6
    return (grams.join(grams.groupBy("gram").agg(F.count("*").alias("items")), "gram")
            .select("number", "gram", before.alias("before"), spare.alias("spare")).where("before <= spare").select("number", "gram"))


def anchor_bitmap(anchors: DataFrame) -> np.ndarray:
    """A bitmap in which two bits are set for every anchor. Its size is fixed; with many anchors more texts pass it in vain."""
    places: list[Column] = [F.shiftrightunsigned("gram", i * BITS).bitwiseAND(F.lit((1 << BITS) - 1)) for i in range(2)]
    filled = anchors.select(F.explode(F.array(*places)).alias("place")).groupBy(F.shiftright("place", 3).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(place & 7 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITS - 3, dtype=np.uint8)
    bitmap[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hashes, each once, whose two bits are set."""
    for i in range(2):
        place = (hashes >> np.uint64(i * BITS)) & np.uint64((1 << BITS) - 1)
        hashes = hashes[bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
    return np.unique(hashes)


def leaks(docs: DataFrame, benchmark: DataFrame, search: Search = Search(), key: str = "doc_id", text: str = "text",
          item: str = "item_id") -> DataFrame:
    """Every benchmark item found in every document: ``key, item, first_word, words, similarity``.

    A document without a finding has no row. The best window counts, the first of equals; ``words`` is its
    length, which is less than the item's if the whole document is. Items shorter than a shingle, and
    null texts on either side, match nothing; repeated documents or items are found each. Neither table passes through Spark's driver.
    """
    listed = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null")
    items = stored(listed.select("text").distinct().select(F.monotonically_increasing_id().alias("number"), "text"), "items")
    anchors = stored(item_anchors(items, search), "anchors")
    bitmap = docs.sparkSession.sparkContext.broadcast(anchor_bitmap(anchors))

    @F.pandas_udf("array<long>")
    def anchors_in(texts: pd.Series) -> pd.Series:
        return pd.Series([in_bitmap(bitmap.value, shingle_hashes(t, search.shingle)).view(np.int64) for t in texts], dtype=object)

    @F.pandas_udf("array<struct<number:long,first_word:long,words:long,similarity:double>>")
    def compare(texts: pd.Series, items: pd.Series) -> pd.Series:
        names = ("number", "first_word", "words", "similarity")
        return pd.Series([[dict(zip(names, hit)) for hit in item_index(tuple((i["number"], i["text"]) for i in some), search).find(t)]
                          for t, some in zip(texts, items)], dtype=object)

    # Declared as not deterministic, the function runs once a text and not again for the filter.
    picked = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), anchors_in.asNondeterministic()(text).alias("grams"))
                    .where(F.size("grams") > 0).withColumn("row", F.monotonically_increasing_id()), "texts-with-anchors")
    met = picked.select("row", F.explode("grams").alias("gram")).join(anchors, "gram").select("row", "number").distinct()
    # A text that meets many items is compared with some at a time.
    turn = F.floor((F.row_number().over(Window.partitionBy("row").orderBy("number")) - 1) / ITEMS)
    together = met.withColumn("turn", turn).join(items, "number").groupBy("row", "turn").agg(
        F.sort_array(F.collect_list(F.struct("number", "text"))).alias("items"))
    found = picked.select("row", "key", "text").join(together, "row").select("key", compare("text", "items").alias("found"))
    return found.select("key", F.inline("found")).join(items, "number").join(listed, "text").select(
        F.col("key").alias(key), F.col("item").alias(item), "first_word", "words", "similarity")
