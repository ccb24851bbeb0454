"""Reorder check: stock at or below its reorder threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QTY = "decimal(18,4)"


def reorder_check(products: DataFrame, stock: DataFrame, warehouse_id: int | None = None) -> DataFrame:
    """Stock rows with ``quantity <= reorder_point + safety_stock`` (nulls read as 0).

    Every product is left-joined to its stock rows, so a product that was
    never stocked appears once with a null warehouse and quantity 0. With a
    ``warehouse_id`` only that warehouse's stock rows are returned and
    never-stocked products are absent. Thresholds are returned as stored.
    """
    zero = F.lit(0).cast(QTY)
    rows = (products.select("product_id", F.col("name").alias("product_name"))
            .join(stock.select("stock_id", "product_id", "warehouse_id", "quantity", "reorder_point", "safety_stock"),
                  "product_id", "left"))
    if warehouse_id is not None:
        rows = rows.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    current = F.coalesce(F.col("quantity"), zero)
    threshold = F.coalesce(F.col("reorder_point"), zero) + F.coalesce(F.col("safety_stock"), zero)
    return (rows.filter(current <= threshold)
            .select("stock_id", "product_id", "product_name", "warehouse_id",
                    current.cast(QTY).alias("current_qty"), "reorder_point", "safety_stock"))
