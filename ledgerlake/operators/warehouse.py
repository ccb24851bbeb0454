"""Warehouse performance: site utilization and transfer lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 100_000


def site_utilization(inventory: DataFrame, default_capacity: int = DEFAULT_CAPACITY,
                     capacities: DataFrame | None = None) -> DataFrame:
    """Per site: summed quantity against capacity (not capped at 1).

    ``capacities`` (``site_id``, ``capacity``) overrides the default per site.
    """
    sites = (inventory.filter(F.col("site_id").isNotNull()).groupBy("site_id")
             .agg(F.coalesce(F.sum(F.col("quantity").cast("double")), F.lit(0.0)).alias("quantity")))
    if capacities is not None:
        sites = sites.join(capacities.select("site_id", F.col("capacity").alias("_cap")), "site_id", "left")
        cap = F.coalesce(F.col("_cap").cast("bigint"), F.lit(default_capacity).cast("bigint"))
    else:
        cap = F.lit(default_capacity).cast("bigint")
    return (sites.withColumn("capacity", cap)
            .select("site_id", "quantity", "capacity",
                    F.try_divide(F.col("quantity"), F.col("capacity").cast("double")).alias("utilization")))


def overall_utilization(inventory: DataFrame, default_capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """The whole network as one row labelled ALL, every row counted."""
    qty = (F.sum(F.col("quantity").cast("double")) if "quantity" in inventory.columns else F.lit(0.0))
    return (inventory.agg(F.coalesce(qty, F.lit(0.0)).alias("quantity"))
            .select(F.lit("ALL").alias("site_id"), "quantity",
                    F.lit(default_capacity).cast("bigint").alias("capacity"),
                    (F.col("quantity") / F.lit(float(default_capacity))).alias("utilization")))


def transfer_flows(movements: DataFrame, src: str = "from_warehouse_id", dst: str = "to_warehouse_id") -> DataFrame:
    """Moved volume per (source, destination) pair, whatever the movement type."""
    return (movements.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & F.col("quantity").isNotNull())
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.sum("quantity").cast("double").alias("quantity")))


def warehouse_summary(inventory: DataFrame, movements: DataFrame,
                      default_capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Each site repeated once per outgoing lane, or once with null lane columns.

    Inventory without a ``site_id`` column gives one row for the whole network, labelled ALL, which has no lanes.
    """
    lanes = transfer_flows(movements).withColumnRenamed("quantity", "transfer_quantity")
    if "site_id" not in inventory.columns:
        return overall_utilization(inventory, default_capacity).select(
            "*", *[F.lit(None).cast(lanes.schema[c].dataType).alias(c) for c in lanes.columns])
    sites = site_utilization(inventory, default_capacity)
    return (sites.join(lanes, sites["site_id"] == lanes["src"], "left")
            .select("site_id", "quantity", "capacity", "utilization", "src", "dst", "transfer_quantity"))
