"""The network of transfers between warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import run_folder


def importance(lanes: DataFrame, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Share of time that a unit of stock spends at each site in the long run: ``warehouse_id, importance``.

    At each step a unit follows its site's outgoing ``lanes`` (``src, dst, quantity``) with probability ``follow``, each in
    proportion to its quantity, and otherwise, or without a lane, goes to any site. Steps are repeated until the
    distance to the limit, summed over all sites, is below ``tolerance``. Each step is written to the shared folder.
    """
    spark, folder = lanes.sparkSession, run_folder(lanes.sparkSession, "importance")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    used = keep(lanes.where("src <> dst and quantity > 0").select("src", "dst", "quantity"), "lanes")
    outgoing = used.groupBy("src").agg(F.sum("quantity").alias("_all"))
    shares = keep(used.join(outgoing, "src").select("src", "dst", (F.col("quantity") / F.col("_all")).alias("share")), "shares")
    sites = used.select(F.explode(F.array("src", "dst")).alias("site")).distinct()
    count = sites.count()
    ranks, turn = sites.select("site", F.lit(1.0 / max(count, 1)).alias("rank"), F.lit(0.0).alias("_in")), 0
    while count:
        turn += 1
        reached = shares.join(ranks, F.col("src") == F.col("site")).groupBy("dst").agg((follow * F.sum(F.col("share") * F.col("rank"))).alias("_in"))
        step = keep(ranks.select("site", F.col("_in").alias("_before")).join(reached, F.col("site") == F.col("dst"), "left").select(
            "site", "_before", F.coalesce("_in", F.lit(0.0)).alias("_in")), f"step-{turn}")
        carried, change = step.agg(F.sum("_in"), F.sum(F.abs(F.col("_in") - F.col("_before")))).head()
        # What no lane carries is spread evenly, which at most doubles the change.
        ranks = step.select("site", (F.col("_in") + (1 - carried) / count).alias("rank"), "_in")
        if 2 * change * follow / (1 - follow) < tolerance:
            break
    return ranks.select(F.col("site").alias("warehouse_id"), F.col("rank").alias("importance"))
