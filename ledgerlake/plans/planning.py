"""Replenishment planning jobs over a folder of inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ledger as ops
from ledgerlake.operators import planning
from ledgerlake.plans.inputs import current_movements
from ledgerlake.plans.ledger import ledger_legs
from ledgerlake.plans.settings import DEFAULT, Settings
from ledgerlake.session import run_folder
from ledgerlake.sources.files import write_version
from ledgerlake.sources.tables import read_table


def layer_aging(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Remaining receipt layers per product and age bucket at the run's as-of instant."""
    return planning.layer_aging(read_table(spark, data_dir, "receipt_batches"), settings.as_of)


def stock_turnover_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover and days on hand per product and warehouse from the ledger."""
    return planning.turnover_by_warehouse(ledger_legs(spark, data_dir))


def open_order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger balance plus open purchase receipts minus open sales shipments, per product and warehouse."""
    return planning.open_order_exposure(
        ops.balances_create(ledger_legs(spark, data_dir)),
        read_table(spark, data_dir, "purchase_order_lines"), read_table(spark, data_dir, "purchase_orders"),
        read_table(spark, data_dir, "sales_order_lines"), read_table(spark, data_dir, "sales_orders"))


def demand_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily demand per product, month and weekday, from the movement history."""
    return planning.demand_baseline(current_movements(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a product was out of stock in a warehouse."""
    return planning.stockout_periods(ledger_legs(spark, data_dir))


def order_allocation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reserve stock for confirmed sales orders; the new snapshot is stored as a version of ``stock``."""
    out_dir = out_dir or run_folder(spark, "order_allocation")
    snapshot = ops.latest_snapshot(read_table(spark, data_dir, "stock_levels"))
    lines = planning.allocate_orders(snapshot, read_table(spark, data_dir, "sales_order_lines"),
                                     read_table(spark, data_dir, "sales_orders"))
    allocated = spark.read.parquet(write_version(lines, f"{out_dir}/allocations"))
    write_version(planning.reserve(snapshot, allocated), f"{out_dir}/stock")
    return allocated


def draft_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn shortages into draft purchase orders.

    Writes order headers (status DRAFT), order lines, and apart from them the shortages without a known supplier.
    """
    out_dir = out_dir or run_folder(spark, "draft_purchase_orders")
    orders, lines = read_table(spark, data_dir, "purchase_orders"), read_table(spark, data_dir, "purchase_order_lines")
    shortages = spark.read.parquet(write_version(planning.stock_shortages(
        ops.latest_snapshot(read_table(spark, data_dir, "stock_levels")), read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "suppliers"), orders, lines), f"{out_dir}/shortages"))
    write_version(shortages.where("supplier_id is null"), f"{out_dir}/unsupplied")
    # Lines may name orders whose header is missing.
    last = orders.select("purchase_order_id").union(lines.select("purchase_order_id")).agg(F.max("purchase_order_id")).head()[0]
    drafts = spark.read.parquet(write_version(planning.draft_orders(shortages, last or 0), f"{out_dir}/lines"))
    write_version(drafts.select("purchase_order_id", "supplier_id", "warehouse_id", "total_amount", F.lit("DRAFT").alias("status"))
                  .distinct(), f"{out_dir}/orders")
    return drafts


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped units, revenue and cost per product category, rolled up the category tree."""
    return planning.category_sales(*[read_table(spark, data_dir, t) for t in (
        "categories", "products", "sales_order_lines", "sales_orders")])
