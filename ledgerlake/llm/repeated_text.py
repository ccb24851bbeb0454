"""Find every passage of a fixed length in bytes that stands anywhere else in a corpus.

A passage starts at every byte of a text. Of the short runs of bytes in a passage, that with the smallest hash is its
anchor. Equal passages have equal anchors at equal places, so only texts aligned at a common anchor can share one.

1. Neighbouring passages with one anchor form a strip of text. Strips are counted by anchor and content: an anchor that stands
   in one strip only has no repeats, and in a strip that occurs twice every passage repeats.
2. Different strips around one anchor are fetched, written to the shared folder in the order of their anchors and read in
   sequence. For each collection of them a Burrows-Wheeler transform is built column by column from the right: every round inserts one
   symbol of each strip, which updates their order and the common prefixes of neighbours. A passage repeats if
   its prefix is shared with a neighbour over the whole length.
3. An anchor with more strips than one collection takes, such as one in a very common sentence, is divided: its passages are halved
   by their place, and each half is dealt out anew by the bytes that all of its passages have in common. At the latest
   when a half is one place, equal passages are equal strips.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

GRAM = 16  # bytes of an anchor
PIECE = 60_000  # passages whose anchors are found together; places within a piece fit 16 bits
STRIPS = 1 << 15  # strips of one collection
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]
TEXT = ["text_a", "text_b"]  # two hashes that stand for a text
STRIP = pa.struct([("anchor", pa.int64()), ("code", pa.int64()), ("start", pa.int32()), ("passages", pa.int32()), ("shift", pa.int32())])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every run of ``GRAM`` bytes."""
    words = data.astype(np.uint64)
    for n in (1, 2, 4):
        words = words[:-n] | words[n:] << np.uint64(8 * n)
    hashes = (words[:-8] * MIX[0]) ^ (words[8:] + MIX[1])
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX[1]
    return hashes ^ (hashes >> np.uint64(29))


def strips(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strips of a text: anchor, first passage, number of passages, and place of the anchor after the first byte.

    Of equal smallest hashes in a passage the last is its anchor.
    """
    whole, found = np.frombuffer(data, dtype=np.uint8), []
    for low in range(0, len(data) - length + 1, PIECE):
        hashes = gram_hashes(whole[low:low + PIECE + length - 1])
        least = (hashes >> np.uint64(16) << np.uint64(16)) | np.arange(0xFFFF, 0xFFFF - len(hashes), -1).astype(np.uint64)
        span, grams = 1, length - GRAM + 1
        while 2 * span <= grams:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < grams:
            least = np.minimum(least[:span - grams], least[grams - span:])
        first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        places = 0xFFFF - (least[first] & np.uint64(0xFFFF)).astype(np.int64)
        found.append(((least[first] >> np.uint64(16)).astype(np.int64), first + low, np.diff(first, append=len(least)), places - first))
    return tuple(np.concatenate(x) for x in zip(*found))


def _partition(values: list[np.ndarray], ends: np.ndarray, chosen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The chosen strips in their order, each with how far it agrees with the one now before it."""
    at = np.flatnonzero(chosen)
    if not len(at):
        return [v[:0] for v in values], ends[:0]
    return [v[at] for v in values], np.minimum.reduceat(ends[:at[-1] + 1], np.concatenate([[0], at[:-1] + 1]))


def shared_passages(texts: list[bytes], shifts: np.ndarray, length: int) -> np.ndarray:
    """For every strip and column whether the passage from that column stands in another strip, too.

    Strips are aligned at their anchors, ``shifts`` bytes after their starts; column 0 is the first of any strip. Their
    texts must be different for each anchor. Columns in which a strip has no passage mean nothing.
    """
    sizes, left = np.array([len(t) for t in texts]), int(shifts.max())
    width = left + int((sizes - shifts).max())
    symbols = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int16) + 1  # 0 is no symbol
    used = np.zeros(257, dtype=np.int16)
    used[symbols] = 1
    symbols = np.cumsum(used, dtype=np.int16)[symbols]
    column = np.arange(len(symbols)) + np.repeat(left - shifts - (np.cumsum(sizes) - sizes), sizes)
    table = np.zeros((width, len(texts)), dtype=np.int16)
    table[column, np.repeat(np.arange(len(texts)), sizes)] = symbols
    shared = np.zeros((len(texts), width), dtype=bool)
    # ``ends``: the column up to which each strip agrees with the one before it in the order.
    order, ends = np.arange(len(texts)), np.full(len(texts), width)
    for place in range(width - 1, -1, -1):
        inserted = table[place][order]
        ends[0] = place  # nothing is before the first; through it, strips with different symbols get this end, too
        for bit in range(int(used.sum()).bit_length()):  # sorted by the new symbol, from its lowest bit up
            ones = inserted >> bit & 1 == 1
            (a, x), ends_a = _partition([order, inserted], ends, ~ones)
            (b, y), ends_b = _partition([order, inserted], ends, ones)
            order, inserted, ends = np.concatenate([a, b]), np.concatenate([x, y]), np.concatenate([ends_a, ends_b])
        long = ends - place >= length
        shared[order, place] = long | np.append(long[1:], False)
    return shared


def _runs(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(hits.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """``text_a, text_b, copies, strips`` for every different text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some, found = batch.slice(at, 256), []
                for text in some["data"]:
                    data = text.as_py()
                    anchor, start, passages, shift = strips(data, length)
                    codes = [xxhash.xxh3_64_intdigest(data[s:s + n]) for s, n in zip(start.tolist(), (passages + length - 1).tolist())]
                    found.append((anchor, np.array(codes, dtype=np.uint64).view(np.int64), start, passages, shift))
                values = [pa.array(np.concatenate(x), field.type) for x, field in zip(zip(*found), STRIP)]
                offsets = np.cumsum([0] + [len(f[0]) for f in found])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, fields=list(STRIP)))
                yield pa.RecordBatch.from_arrays([some["text_a"], some["text_b"], lists], [*TEXT, "strips"])

    schema = "text_a long, text_b long, strips array<struct<anchor:long,code:long,start:int,passages:int,shift:int>>"
    return texts.select(*TEXT, "data").mapInArrow(cut, schema).groupBy(*TEXT).agg(F.first("strips").alias("strips"), F.count("*").alias("copies"))


def _compare(found: DataFrame, length: int) -> DataFrame:
    """Repeats among different strips of equal anchors: ``text_a, text_b, start, passages``, for strips that occur once."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def repeats(rows: list[dict]) -> pa.RecordBatch:
            shifts = np.array([r["shift"] for r in rows])
            shared, out = shared_passages([r["data"] for r in rows], shifts, length), []
            for row, hits, first in zip(rows, shared, shifts.max() - shifts):
                if row["n"] == 1:
                    out += [(row["text_a"], row["text_b"], row["start"] + int(s), int(n)) for s, n in zip(*_runs(hits[first:first + row["passages"]]))]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*out)) or [[]] * 4, [pa.int64()] * 2 + [pa.int32()] * 2)],
                                              [*TEXT, "start", "passages"])

        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= STRIPS and row["anchor"] != held[-1]["anchor"]:
                    yield repeats(held)
                    held = []
                held.append(row)
        if held:
            yield repeats(held)

    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "text_a long, text_b long, start int, passages int")


def _halves(found: DataFrame, length: int) -> DataFrame:
    """Strips of crowded anchors, whose passages lie at places ``low`` to ``high`` before the anchor, divided in the middle."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    sides = F.explode(F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high"))))
    kept = [c for c in found.columns if c not in ("low", "high")]
    rows = found.select(*kept, sides.alias("side")).select(*kept, "side.*")
    first, last = F.greatest(-F.col("shift"), "low"), F.least(F.col("passages") - F.col("shift") - 1, "high")
    common = F.substring("data", F.col("high") + F.col("shift") + 1, F.col("low") - F.col("high") + length)
    data = F.substring("data", first + F.col("shift") + 1, last - first + length)
    return rows.where(first <= last).select(
        *TEXT, "n", F.xxhash64("anchor", "high", common).alias("anchor"), F.xxhash64(data).alias("code"), (F.col("start") + first + F.col("shift")).alias("start"),
        (last - first + 1).alias("passages"), (-first).alias("shift"), data.alias("data"), "low", "high")


def _once(rows: DataFrame, *more: str) -> DataFrame:
    """One row for each different strip, with the number ``n`` of its occurrences."""
    one = F.struct(*TEXT, "start", "passages", "shift", *more)
    return rows.groupBy("anchor", "code").agg(F.sum("n").alias("n"), F.min(one).alias("one")).select("anchor", "code", "n", "one.*")


def _whole(rows: DataFrame, different: DataFrame) -> DataFrame:
    """The strips among ``rows`` that occur more than once."""
    return rows.where("n = 1").join(different.where("n > 1").select("anchor", "code"), ["anchor", "code"]).select(*TEXT, "start", "passages")


def repeats(texts: DataFrame, length: int) -> DataFrame:
    """``text_a, text_b, start, passages``: runs of passages that repeat; ``texts`` has ``text_a, text_b, data``, none shorter than ``length``."""
    cut = stored(_cut(texts, length), "strips")
    rows = cut.select(*TEXT, F.col("copies").alias("n"), F.inline("strips"))
    # The smallest and largest content tell whether an anchor has different strips.
    anchors = stored(rows.groupBy("anchor").agg(F.sum("n").alias("all"), F.min("code").alias("least"), F.max("code").alias("most")).where("all > 1"), "anchors")
    met = stored(rows.join(anchors.select("anchor", (F.col("least") != F.col("most")).alias("mixed")), "anchor"), "met")
    out = [cut.where("copies > 1").select(*TEXT, F.lit(0).alias("start"), F.expr("element_at(strips, -1).start + element_at(strips, -1).passages").alias("passages")),
           met.where("not mixed and n = 1").select(*TEXT, "start", "passages")]
    mixed = met.where("mixed")
    different = stored(_once(mixed), "different")
    out.append(_whole(mixed, different))
    wanted = different.groupBy(*TEXT).agg(F.collect_list(F.struct("anchor", "code", "n", "start", "passages", "shift")).alias("wanted"))
    once = texts.groupBy(*TEXT).agg(F.first("data").alias("whole"))
    found = once.join(wanted, TEXT).select(*TEXT, "whole", F.inline("wanted")).withColumn(
        "data", F.substring("whole", F.col("start") + 1, F.col("passages") + length - 1)).drop("whole")
    found = stored(found.withColumns({"low": F.lit(GRAM - length), "high": F.lit(0)}), "aligned")
    while True:
        groups = found.groupBy("anchor").agg(F.count("*").alias("strips"), F.min("n").alias("least")).where("strips > 1 and least = 1")
        crowded = stored(groups.where(F.col("strips") > STRIPS).select("anchor"), "crowded")
        few = groups.where(F.col("strips") <= STRIPS).select("anchor")
        out.append(stored(_compare(found.join(few, "anchor", "left_semi"), length), "repeats"))
        if crowded.isEmpty():
            break
        halves = stored(_halves(found.join(crowded, "anchor", "left_semi"), length), "halves")
        found = stored(_once(halves, "data", "low", "high"), "aligned")
        out.append(_whole(halves, found))
    union = out[0]
    for more in out[1:]:
        union = union.unionByName(more)
    return union


def _named(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def find(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``data`` (the text's bytes) and ``repeated`` for every row.

    ``repeated`` lists ``start`` and ``end`` of the longest runs of bytes that are covered by strings of ``length`` bytes which also start
    anywhere else, in the same text or another. Repeated rows repeat each other. Null is an empty text; texts shorter than
    ``length`` have no such strings. ``length`` must be 17 or more, and less than 5,000.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("_key"), data.alias("data"), *_named(data))
    found = repeats(rows.where(F.octet_length("data") >= length).select(*TEXT, "data"), length).groupBy(*TEXT).agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("passages") + length - 1).alias("end")))).alias("runs"))
    # Runs that overlap or touch become one.
    none = F.array().cast("array<struct<start:int,end:int>>")
    last = lambda done: F.element_at(done, -1)
    joined = F.aggregate(F.coalesce("runs", none), none, lambda done, run: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= run["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["end"], run["end"]).alias("end"))))).otherwise(F.concat(done, F.array(run))))
    return rows.join(found, TEXT, "left").select(F.col("_key").alias(key), "data", joined.alias("repeated"))
