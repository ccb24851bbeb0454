"""Near-duplicates by SimHash, found with a Gray-order hierarchical index.

Fingerprints that differ in at most ``radius`` bits are linked, and documents that are
linked, directly or through others, form a group.

* Equal fingerprints are one node, so exact copies cost nothing more.
* The 64 bits are cut into ``radius + 2`` blocks. Two linked fingerprints agree on at least two
  of them, so they meet in the cell of those two blocks' values.
* A cell is searched with the index: its fingerprints are sorted by Gray rank, neighbours are
  gathered under nodes that hold the bits all of them share, and differences add up on the
  way down. A node whose sum exceeds the radius is left with everything beneath it.
* A crowded cell is divided by its remaining bits, cut into ``radius + 1`` blocks: linked fingerprints agree on at least one
  of these. What is still crowded then is dealt out in slices, and every two slices meet in one task.
* Each task reports a spanning forest of its links instead of all pairs, which keeps every
  group whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

BITS = 64
FANOUT = 16
CELL = 4096  # fingerprints that are searched together
QUERIES = 256  # fingerprints that go down the index together, which bounds the memory
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    Words are lower-cased (A-Z) runs without ASCII white space. A bit is set if it is set in over half of the
    shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    each = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    hashes = np.fromiter(each, dtype="<u8", count=len(words) - shingle + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (its 64 bits as a signed integer) of every row."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(key), of(F.col(text)).alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over codes in Gray order; ``search`` finds all codes within a radius."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        ones = zeros = codes[self.order]  # bits set in all codes below a node, and bits set in any
        fixed = [np.full(len(codes), np.uint64(2**64 - 1))]
        values = [ones]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            fixed.append(~(ones ^ zeros))
            values.append(ones)
        # Every node keeps only the shared bits that its parent doesn't have yet.
        for level in range(len(fixed) - 1):
            fixed[level] = fixed[level] & ~fixed[level + 1][np.arange(len(fixed[level])) // FANOUT]
        self.levels = list(zip(fixed, values))[::-1]

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions (in ``queries``, in the indexed codes) that differ in at most ``radius`` bits."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(node), dtype=np.uint8)
        for depth, (fixed, values) in enumerate(self.levels):
            if depth:
                first, size = node * FANOUT, len(fixed)
                node = (first[:, None] + np.arange(FANOUT)).ravel()
                inside = node < size
                query, apart, node = np.repeat(query, FANOUT)[inside], np.repeat(apart, FANOUT)[inside], node[inside]
            apart = apart + np.bitwise_count((queries[query] ^ values[node]) & fixed[node])
            near = apart <= radius
            query, node, apart = query[near], node[near], apart[near]
        return query, self.order[node]


def forest(codes: np.ndarray, radius: int) -> np.ndarray:
    """For every code the position of the first code of its group, with links of at most ``radius`` bits."""
    index, group = GrayIndex(codes), np.arange(len(codes))
    for start in range(0, len(codes), QUERIES):
        a, b = index.search(codes[start:start + QUERIES], radius)
        a = a + start
        a, b = a[a > b], b[a > b]
        while len(a):
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(group, high[apart], low[apart])
            while (shorter := group[group] != group).any():
                group[shorter] = group[group[shorter]]
    return group


def block_masks(bits: list[int], blocks: int) -> list[int]:
    """``bits`` (their places) cut into ``blocks`` masks of about equal size."""
    return [sum(1 << int(b) for b in part) for part in np.array_split(bits, blocks)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _in_cells(rows: DataFrame, masks: Column) -> DataFrame:
    """``rows`` in one cell for each of ``masks``: ``blocks, value, node, fingerprint``."""
    return rows.select("node", "fingerprint", F.explode(masks).alias("blocks")).withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("blocks")))


def _cells(nodes: DataFrame, radius: int) -> DataFrame:
    """Nodes in cells where all that are within ``radius`` bits meet, with the number of ``slices`` of each cell.

    Cells of one node are left out. A first cell holds two blocks' values, and one of over ``CELL`` nodes gives way to cells that hold a third.
    """
    first = [x | y for x, y in combinations(block_masks(list(range(BITS)), radius + 2), 2)]
    finer = F.create_map(*[x for mask in first for x in (F.lit(_signed(mask)).cast("long"), F.array(*[
        F.lit(_signed(mask | more)).cast("long") for more in block_masks([b for b in range(BITS) if not mask >> b & 1], radius + 1)]))])
    cells = _in_cells(nodes, F.array(*[F.lit(_signed(m)).cast("long") for m in first]))
    sizes = lambda of: of.groupBy("blocks", "value").agg(F.count("*").alias("size")).where("size > 1")
    counts = stored(sizes(cells), "cells")
    crowded = _in_cells(cells.join(counts.where(F.col("size") > CELL), ["blocks", "value"]), finer[F.col("blocks")])
    return cells.join(counts.where(F.col("size") <= CELL), ["blocks", "value"]).unionByName(
        crowded.join(sizes(crowded), ["blocks", "value"])).withColumn("slices", F.ceil(F.col("size") / CELL).cast("int")).drop("size")


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a > b`` of nodes that connect all nodes within ``radius`` bits of each other.

    ``nodes`` has distinct ``fingerprint`` values and their ``node`` numbers.
    """
    other = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda x: F.when(
        x != F.col("slice"), F.struct(F.least(x, "slice").alias("i"), F.greatest(x, "slice").alias("j"))))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    met = (_cells(nodes, radius)
           .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices").cast("int"))
           .select("blocks", "value", "node", "fingerprint",
                   F.explode(F.when(F.col("slices") == 1, alone).otherwise(F.array_compact(other))).alias("pair"))
           # At most two slices of one cell.
           .groupBy("blocks", "value", "pair").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
           .select(F.col("members.node").alias("nodes"), F.col("members.fingerprint").alias("codes")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for nodes_, codes in zip(batch["nodes"], batch["codes"]):
                numbers = np.asarray(nodes_)
                order = np.argsort(numbers)
                numbers, codes_ = numbers[order], np.asarray(codes)[order].view(np.uint64)
                group = forest(codes_, radius)
                apart = group != np.arange(len(group))
                if apart.any():
                    yield pd.DataFrame({"a": numbers[apart], "b": numbers[group[apart]]})

    return met.mapInPandas(search, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with an edge.

    ``edges`` has columns ``a > b``. In turn, every node hands its larger and its smaller neighbours to the
    smallest node it knows, until all edges lead to the roots. Each turn is written to the shared folder.
    """
    def nearest(sides: DataFrame) -> DataFrame:
        return sides.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("low"))

    edges, known = stored(edges.select("a", "b"), "links"), None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("next")).union(edges.select("b", "a"))
        large = both.join(nearest(both), "node").where("next > node").select(F.col("next").alias("node"), F.col("low").alias("next"))
        large = large.distinct()
        small = large.join(nearest(large), "node")
        edges = stored(small.select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("next").alias("node"), "low"))).alias("e"))
                       .select(F.col("e.node").alias("a"), F.col("e.low").alias("b")).where("a > b").distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) % 1000003"))).head()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = state


def groups(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: ``key, fingerprint, component_id``.

    ``component_id`` is the smallest key of the group. Null and empty texts have fingerprint 0 and are linked
    like any other. Repeated rows are kept and share a group; a row with a null key gets a group, but never names
    one unless all its members' keys are null. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min(key).alias("node"))
    roots = components(links(nodes.where("node is not null"), radius))
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
