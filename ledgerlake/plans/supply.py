"""Jobs for supply planning and for putting the books right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import closings, ledger as ledger_ops, merging, supply, tracing
from ledgerlake.plans.ledger import ledger_legs, valid_movements
from ledgerlake.session import run_folder
from ledgerlake.sources.files import write_version
from ledgerlake.sources.tables import read_table, table_path

# The tables whose rows name a product.
PRODUCT_TABLES = ("stock_levels", "site_inventory", "stock_movements", "receipt_batches", "purchase_order_lines", "sales_order_lines")


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to receipt per supplier and receiving warehouse."""
    return supply.lead_times(read_table(spark, data_dir, "purchase_orders"), read_table(spark, data_dir, "purchase_receipts"))


def safety_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder point and safety stock per product and warehouse, from past demand and lead times."""
    issues = valid_movements(spark, data_dir).where("movement_type = 'OUT'")
    return supply.safety_stock(issues, read_table(spark, data_dir, "products"), supplier_lead_times(spark, data_dir))


def transfer_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that fill shortages from other warehouses' surplus."""
    return supply.transfer_proposals(ledger_ops.latest_snapshot(read_table(spark, data_dir, "stock_levels")))


def closing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances that differ from what was known when the month was closed."""
    return closings.closing_restatements(*[read_table(spark, data_dir, t) for t in ("stock_movements", "products", "warehouses")])


def receipt_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issued unit traced back through all transfers to its receipt, to recall a faulty delivery."""
    return tracing.receipt_trace(ledger_legs(spark, data_dir))


def merge_duplicate_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge products entered twice, and point all rows that name them to the product kept.

    Writes ``products`` without the merged rows and the six referring tables to ``out_dir``, a new folder that has the form of
    ``data_dir``, so that jobs can read it in its place. The tables read are never changed.
    """
    out_dir = out_dir or run_folder(spark, "merge_duplicate_products")
    products = read_table(spark, data_dir, "products")
    merged = spark.read.parquet(write_version(merging.doubled_products(products), f"{out_dir}/merged"))
    stored = lambda table: spark.read.parquet(table_path(data_dir, table))
    stored("products").join(merged, "product_id", "left_anti").select(*stored("products").columns).write.parquet(table_path(out_dir, "products"))
    for table in PRODUCT_TABLES:
        merging.point_to_kept(stored(table), merged).write.parquet(table_path(out_dir, table))
    return merging.moved_rows([read_table(spark, data_dir, t) for t in PRODUCT_TABLES], merged)
