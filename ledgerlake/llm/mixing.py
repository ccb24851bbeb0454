"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's target
divided by its size. Running sums of these expectations, plus one random offset, cross an
integer boundary once per copy. Documents are summed in the order of their sizes, so
neighbours are alike and a source's words stay near its target.

A running sum over a source is its number of earlier documents times the rate. It is found
from counts per size and slice, where the slice is a hash of the key. A size has as many slices as its
documents need, so neither a hot source nor a hot size is ever in one task.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import split_words, stored

SLICE = 100_000  # documents of one source and size that are ordered together, about


def targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Adds each source's ``target``: its weighted share of all sizes, at most ``most`` times its size.

    ``sources`` has one row per source, with ``source`` and ``source_size``. Weights are dealt in the
    order of the source names (code points, null last), over and over. What a capped source
    leaves is shared again by weight until no source is above its cap: with sources ordered by cap per weight,
    the capped ones come first, and the rest share evenly per weight.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    place = (F.row_number().over(everything) - 1) % len(weights) + 1
    return (sources
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            # The first source that its even share doesn't fill sets the level for all that follow.
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def copies(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
           seed: int = 7, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: ``key, size, source_size, target, copies``.

    ``size`` is the number of words unless given. Null texts have size 0, null sources are
    one source, repeated rows count each. The same rows and ``seed`` give the same mix.
    An empty table gives an empty result. Sources are expected to be far fewer than documents:
    their table of sizes is ordered in one task.
    """
    size = F.size(split_words(F.col(text))) if size is None else size
    # Rows without a key are told apart by their texts.
    others = [F.when(F.col(key).isNull(), F.col(text))] if text in docs.columns else []
    sized = stored(docs.select(F.col(key), F.col(source).alias("source"), size.cast("long").alias("size"),
                               F.xxhash64(key, *others, F.lit(seed)).alias("draw")), "sizes")
    goals = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    # Documents of smaller sizes, then those of the same size in earlier slices. A source of W words has at most
    # sqrt(2 W) different sizes, so the first running sum stays short.
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sized.groupBy("source", "size").count().select(
        "source", "size", F.ceil(F.col("count") / SLICE).alias("slices"), F.coalesce(F.sum("count").over(smaller), F.lit(0)).alias("smaller")), "counts")
    sliced = sized.alias("r").join(sizes.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.size") == F.col("s.size"))).select(
        "r.*", "smaller", F.pmod("draw", "slices").alias("slice"))
    alike = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = sliced.groupBy("source", "size", "slice", "smaller").count().withColumn("alike", F.coalesce(F.sum("count").over(alike), F.lit(0)))
    plan = cells.alias("c").join(goals.alias("g"), F.col("c.source").eqNullSafe(F.col("g.source"))).select(
        "c.source", "c.size", "slice", (F.col("smaller") + F.col("alike")).alias("earlier"), "source_size", "target")
    within = Window.partitionBy("source", "size", "slice").orderBy("draw", key)
    ranked = sliced.withColumn("rank", F.row_number().over(within))
    offset = random.Random(seed).random()
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    upto = lambda n: F.floor(n * rate + offset)
    same = (F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size"))
            & (F.col("r.slice") == F.col("p.slice")))
    place = F.col("earlier") + F.col("rank")
    return ranked.alias("r").join(plan.alias("p"), same).select(
        key, F.col("r.size").alias("size"), "source_size", "target", (upto(place) - upto(place - 1)).alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered by ``copy`` from 1.

    Documents the mix leaves out are gone. Rows that share a key, or have none, are all taken as often
    as the most taken of them.
    """
    taken = copies(docs, key=key, **settings).groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    kept = [c for c in docs.columns if c != "copy"]
    return docs.select(*kept).join(taken, F.col(key).eqNullSafe(F.col("_key"))).select(
        *kept, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))
