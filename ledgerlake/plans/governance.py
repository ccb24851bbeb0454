"""Data governance jobs: conformance, integrity checks, deletes, ids, tree paths, counts and audits.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.columns import ts_lit
from ledgerlake.operators import audit, cleaning, hierarchy, ids, integrity
from ledgerlake.plans.inputs import current_movements
from ledgerlake.plans.outputs import publish
from ledgerlake.plans.settings import DEFAULT, Settings
from ledgerlake.schemas import TABLES
from ledgerlake.session import run_folder
from ledgerlake.sources.files import append_new, write_version
from ledgerlake.sources.tables import read_table

# The relational movement table: its columns, in order, with their types.
RELATIONAL_MOVEMENTS_DDL = (
    "movement_id bigint, movement_reference string, product_id bigint, from_warehouse_id bigint, "
    "to_warehouse_id bigint, quantity decimal(18,4), movement_type string, reason string, "
    "related_table string, related_id bigint, created_by string, created_at timestamp")


def _tables(spark: SparkSession, data_dir: str, names=TABLES) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in names}


def conform_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Movement rows brought to the relational movement table's columns and types."""
    return cleaning.conform_table(read_table(spark, data_dir, "stock_movements"),
                                  StructType.fromDDL(RELATIONAL_MOVEMENTS_DDL),
                                  {"created_at": ts_lit(settings.as_of)})


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_required(_tables(spark, data_dir, list(integrity.NOT_NULL)))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_constraints(_tables(spark, data_dir, list(integrity.CHECKS)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_unique(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_tables(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rule family over every table, written as the violation report."""
    return publish(spark, integrity.integrity_audit(_tables(spark, data_dir)), "integrity_audit", out_dir)


def delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled purchase orders; their lines go with them. Stores the remaining lines."""
    out_dir = out_dir or run_folder(spark, "delete_cascade")
    orders = read_table(spark, data_dir, "purchase_orders")
    cancelled = orders.filter(F.col("status") == "CANCELLED")
    remaining = integrity.delete_cascade(read_table(spark, data_dir, "purchase_order_lines"), cancelled,
                                         "purchase_order_id", "purchase_order_id")
    return spark.read.parquet(write_version(remaining, f"{out_dir}/purchase_order_lines"))


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive suppliers; products that used them lose their supplier."""
    gone = read_table(spark, data_dir, "suppliers").filter(F.col("is_active") == F.lit(False))
    products = read_table(spark, data_dir, "products")
    return integrity.delete_set_null(products, gone, "supplier_id", "supplier_id").select("product_id", "supplier_id")


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive products that movements or order lines still reference."""
    requested = read_table(spark, data_dir, "products").filter(F.col("is_active") == F.lit(False))
    refs = {t: read_table(spark, data_dir, t) for t in ("stock_movements", "purchase_order_lines",
                                                          "sales_order_lines")}
    return integrity.delete_restrict(requested, refs)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New consecutive ids for the current movements in (created_at, movement_id) order."""
    return (ids.assign_ids(current_movements(spark, data_dir).select("movement_id", "created_at"),
                           [("created_at", True), ("movement_id", True)], start=1)
            .select("movement_id", "new_id"))


def category_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.tree_paths(read_table(spark, data_dir, "categories"), "category_id", "parent_category_id")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.table_counts(_tables(spark, data_dir))


# What makes an audit row one row, however often its run is repeated.
AUDIT_KEY = ["table_name", "operation", "record_id", "changed_at"]


# --- audit ----------------------------------------------------------------

def _inventory_changes(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return audit.changes_between(read_table(spark, data_dir, "site_inventory"), "inventory_id", "last_updated",
                                 ts_lit(settings.change_before), ts_lit(settings.change_after))


def capture_changes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Net changes of site inventory between its two snapshot instants."""
    return _inventory_changes(spark, data_dir, settings)


def audit_log_entries_frame(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return audit.audit_log(_inventory_changes(spark, data_dir, settings), "site_inventory", "inventory_id",
                           settings.audit_user, settings.change_after)


def audit_log_entries(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                      out_dir: str | None = None) -> DataFrame:
    """Audit log rows for the inventory changes, appended to the audit log table."""
    out_dir = out_dir or run_folder(spark, "audit_log")
    return append_new(audit_log_entries_frame(spark, data_dir, settings), f"{out_dir}/audit_log", AUDIT_KEY)


def audit_stock_changes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                        out_dir: str | None = None) -> DataFrame:
    """Costing-schema audit rows for the inventory changes, appended to the audit table."""
    out_dir = out_dir or run_folder(spark, "audit_stock_changes")
    rows = audit.audit_stock_changes(_inventory_changes(spark, data_dir, settings), "site_inventory",
                                     "inventory_id", settings.change_after)
    return append_new(rows, f"{out_dir}/audit_stock_changes", AUDIT_KEY)


def audit_trail(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Audit log entries newest first with their position."""
    return audit.audit_trail(audit_log_entries_frame(spark, data_dir, settings))
