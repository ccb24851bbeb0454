"""Jobs that look for patterns in stock, movements and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import financial, network, orders, trends, warehouse
from ledgerlake.plans.inputs import current_movements, kpi_inventory, kpi_movements
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed daily demand per product."""
    return trends.smoothed_demand(current_movements(spark, data_dir))


def movement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements whose quantity is far from what is usual for their product."""
    return trends.movement_anomalies(current_movements(spark, data_dir))


def add_product_days(movements: DataFrame, table_dir: str) -> DataFrame:
    """Add the daily summaries of further movements to the table at ``table_dir``, and return the table.

    Nothing stored is read, and movements delivered again change no later answer.
    """
    trends.daily_product_sketches(movements).write.mode("append").parquet(table_dir)
    return movements.sparkSession.read.parquet(table_dir)


def distinct_products_moved(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """How many different products moved per warehouse in the last 30 days, day by day, from stored daily summaries."""
    table_dir = table_dir or f"{run_folder(spark, 'distinct_products_moved')}/days"
    return trends.products_in_trailing_days(add_product_days(read_table(spark, data_dir, "stock_movements"), table_dir))


def warehouse_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses scored by how much moving stock ends up there."""
    return network.importance(warehouse.transfer_flows(kpi_movements(spark, data_dir)))


def stock_value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value by category and site with all subtotals."""
    return financial.stock_value_cube(kpi_inventory(spark, data_dir), read_table(spark, data_dir, "products"))


def same_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose names are spelt differently on different orders."""
    return orders.same_customers(read_table(spark, data_dir, "sales_orders"))


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that often share a sales order."""
    return orders.products_sold_together(read_table(spark, data_dir, "sales_order_lines"))
