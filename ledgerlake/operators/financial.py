"""Financial metrics: row values, holding cost, value Pareto and ABC classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.scans import global_running_sum

HOLDING_COST_RATE = 0.20
CLASS_A_SHARE = 0.80
CLASS_B_SHARE = 0.95


def row_inventory_value(inventory: DataFrame) -> DataFrame:
    """Add ``inventory_value = quantity * unit_cost`` to each row."""
    return inventory.withColumn("inventory_value",
                                F.col("quantity").cast("double") * F.col("unit_cost").cast("double"))


def holding_cost(inventory: DataFrame, rate: float = HOLDING_COST_RATE) -> DataFrame:
    """Add ``annual_holding_cost = inventory_value * rate`` (computing the value if absent)."""
    valued = inventory if "inventory_value" in inventory.columns else row_inventory_value(inventory)
    return valued.withColumn("annual_holding_cost", F.col("inventory_value") * F.lit(float(rate)))


def value_pareto(inventory: DataFrame) -> DataFrame:
    """Products by summed value, descending (ties by id), with running value and share.

    The share divides by the grand total, or by 1 when the total is not
    positive. The running sum is a two-level distributed scan.
    """
    values = (row_inventory_value(inventory).filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("inventory_value").alias("inventory_value")))
    ranked = global_running_sum(values, [("inventory_value", False), ("product_id", True)],
                                {"cum_value": F.col("inventory_value")})
    # The grand total is a global aggregate (exactly one row), attached by broadcasting that row.
    total = F.broadcast(values.agg(F.sum("inventory_value").alias("_total")))
    divisor = F.when(F.col("_total") > 0, F.col("_total")).otherwise(F.lit(1.0))
    return (ranked.crossJoin(total)
            .select("product_id", "inventory_value", "cum_value", (F.col("cum_value") / divisor).alias("pct_cum")))


def abc_label(share, a: float = CLASS_A_SHARE, b: float = CLASS_B_SHARE):
    return F.when(share <= a, "A").when(share <= b, "B").otherwise("C")


def abc_classification(inventory: DataFrame, a: float = CLASS_A_SHARE, b: float = CLASS_B_SHARE) -> DataFrame:
    """Class A up to cumulative share ``a``, B up to ``b``, else C; the share includes the product."""
    return value_pareto(inventory).select("product_id", abc_label(F.col("pct_cum"), a, b).alias("class"))


def financial_summary(inventory: DataFrame, rate: float = HOLDING_COST_RATE,
                      a: float = CLASS_A_SHARE, b: float = CLASS_B_SHARE) -> DataFrame:
    """Each inventory row with value, annual holding cost and its product's class."""
    classes = abc_classification(inventory, a, b)
    return holding_cost(inventory, rate).join(classes, "product_id", "left").select(
        *inventory.columns, "inventory_value", "annual_holding_cost", "class")


def stock_value_cube(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock quantity and value per product category and site, with all subtotals and the grand total.

    ``all_categories`` and ``all_sites`` tell a subtotal from the group of rows without a category or site. Rows are summed per
    product and site before they meet their categories.
    """
    sums = lambda n: [n.alias("inventory_rows"), F.sum("quantity").alias("quantity"), F.sum("inventory_value").alias("inventory_value")]
    held = row_inventory_value(inventory).groupBy("product_id", "site_id").agg(*sums(F.count("*")))
    placed = held.join(products.select("product_id", "category_id"), "product_id", "left")
    cube = placed.cube("category_id", "site_id").agg(
        (F.grouping("category_id") == 1).alias("all_categories"), (F.grouping("site_id") == 1).alias("all_sites"), *sums(F.sum("inventory_rows")))
    # A cube over no rows still has a grand total.
    return cube.where("inventory_rows > 0").select("all_categories", "all_sites", "category_id", "site_id", "inventory_rows", "quantity", "inventory_value")
