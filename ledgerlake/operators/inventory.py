"""Inventory KPIs per stocked product: value, turnover, days on hand, dead stock.

Inputs are the cleaned ETL frames: ``inventory`` rows (``product_id``,
``site_id``, ``quantity``, ``unit_cost``) and ``movements`` rows
(``product_id``, ``movement_type``, ``quantity``, ``modified_date``).
Each input is aggregated to one row per product before the two meet, so the
only join is between two per-product tables and a hot product never lands in
a single task: its rows are folded by the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import fractional_days, is_outbound, safe_ratio, ts_lit

DEAD_STOCK_DAYS = 180
DAYS_PER_YEAR = 365.0


def _stocked(inventory: DataFrame) -> DataFrame:
    return inventory.filter(F.col("product_id").isNotNull())


def product_stock_value(inventory: DataFrame) -> DataFrame:
    """Per product: summed quantity, plain (unweighted) mean unit cost, and their product."""
    return (_stocked(inventory).groupBy("product_id")
            .agg(F.sum(F.col("quantity").cast("double")).alias("quantity"),
                 F.avg(F.col("unit_cost").cast("double")).alias("unit_cost"))
            .withColumn("unit_cost", F.coalesce("unit_cost", F.lit(0.0)))
            .withColumn("inventory_value", F.col("quantity") * F.col("unit_cost")))


def movement_profile(movements: DataFrame) -> DataFrame:
    """Per product in the movements: outbound units and the latest movement time.

    One conditional aggregate serves turnover, recency and dead stock.
    """
    return (movements.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum(F.when(is_outbound("movement_type"), F.col("quantity"))).alias("_out"),
                 F.max("modified_date").alias("last_movement"))
            .select("product_id",
                    F.coalesce(F.col("_out").cast("double"), F.lit(0.0)).alias("cogs_quantity"),
                    "last_movement"))


def _with_profile(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    stock = product_stock_value(inventory)
    return (stock.join(movement_profile(movements), "product_id", "left")
                 .withColumn("cogs_quantity", F.coalesce("cogs_quantity", F.lit(0.0))))


def _turnover(quantity="quantity", cogs="cogs_quantity"):
    return safe_ratio(cogs, quantity)


def _doh(ratio):
    return F.when(ratio > 0, F.lit(DAYS_PER_YEAR) / ratio)


def outbound_quantity(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Per stocked product, outbound units moved (0 if none). Units, not money."""
    return _with_profile(inventory, movements).select("product_id", "cogs_quantity")


def turnover_ratio(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Outbound units / on-hand quantity when the quantity is positive; not annualized."""
    return (_with_profile(inventory, movements)
            .select("product_id", "quantity", "cogs_quantity", _turnover().alias("turnover_ratio")))


def days_on_hand(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """365 / turnover ratio when the ratio is positive, else null."""
    return (turnover_ratio(inventory, movements)
            .select("product_id", "turnover_ratio", _doh(F.col("turnover_ratio")).alias("doh")))


def movement_recency(movements: DataFrame, as_of) -> DataFrame:
    """Per product: latest movement of any type and its age in fractional days at ``as_of``."""
    return (movement_profile(movements)
            .select("product_id", "last_movement",
                    fractional_days("last_movement", ts_lit(as_of)).alias("days_since_last_movement")))


def _dead(days_col, days: float):
    return F.coalesce(days_col > F.lit(float(days)), F.lit(False))


def dead_stock(inventory: DataFrame, movements: DataFrame, as_of, days: float = DEAD_STOCK_DAYS) -> DataFrame:
    """Stocked products whose latest movement is strictly more than ``days`` before ``as_of``.

    A product that never moved is not dead stock.
    """
    age = fractional_days("last_movement", ts_lit(as_of))
    return (_with_profile(inventory, movements)
            .select("product_id", age.alias("days_since_last_movement"))
            .withColumn("dead_stock", _dead(F.col("days_since_last_movement"), days)))


def inventory_summary(inventory: DataFrame, movements: DataFrame, as_of,
                      days: float = DEAD_STOCK_DAYS) -> DataFrame:
    """The inventory KPI summary, one row per stocked product."""
    base = _with_profile(inventory, movements)
    ratio = _turnover()
    age = fractional_days("last_movement", ts_lit(as_of))
    return base.select(
        "product_id", "quantity", "inventory_value",
        ratio.alias("turnover_ratio"),
        _doh(ratio).alias("doh"),
        _dead(age, days).alias("dead_stock"),
    )
