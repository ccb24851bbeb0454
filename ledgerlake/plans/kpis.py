"""KPI jobs over a folder of inventory tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The four
summaries (inventory, movement, warehouse, financial) are also written as
Parquet, with a CSV copy of the inventory and movement summaries when CSV
output is enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleaning, financial, inventory, movement, warehouse
from ledgerlake.plans.inputs import kpi_inventory, kpi_movements, timed_movements
from ledgerlake.plans.outputs import publish
from ledgerlake.plans.settings import DEFAULT, Settings
from ledgerlake.sources.tables import read_table


# --- cleaning -------------------------------------------------------------

def clean_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored movement row with a product; null quantity becomes 0."""
    return cleaning.clean_movements(read_table(spark, data_dir, "stock_movements"))


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored site inventory row; null or NaN quantity and cost become 0."""
    return cleaning.clean_inventory(read_table(spark, data_dir, "site_inventory"))


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned movement rows with a readable modification time and its UTC date."""
    cleaned = cleaning.clean_movements(read_table(spark, data_dir, "stock_movements"))
    return (cleaning.resolve_event_time(cleaned, "modified_date")
            .select("movement_id", "product_id", "movement_type", "quantity", "event_time", "event_date"))


def outbound_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movement rows of an outbound type."""
    return cleaning.outbound_movements(read_table(spark, data_dir, "stock_movements"))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows with normalized column names and a default unit cost, ready as inventory input."""
    return cleaning.normalize_columns(read_table(spark, data_dir, "stock_levels"),
                                      {"quantity": 0, "unit_cost": 0.0})


# --- inventory metrics ----------------------------------------------------

def product_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.product_stock_value(kpi_inventory(spark, data_dir))


def outbound_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.outbound_quantity(kpi_inventory(spark, data_dir), kpi_movements(spark, data_dir))


def turnover_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.turnover_ratio(kpi_inventory(spark, data_dir), kpi_movements(spark, data_dir))


def days_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.days_on_hand(kpi_inventory(spark, data_dir), kpi_movements(spark, data_dir))


def movement_recency(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inventory.movement_recency(kpi_movements(spark, data_dir), settings.as_of)


def dead_stock(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inventory.dead_stock(kpi_inventory(spark, data_dir), kpi_movements(spark, data_dir),
                                settings.as_of, settings.dead_stock_days)


def inventory_summary_frame(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inventory.inventory_summary(kpi_inventory(spark, data_dir), kpi_movements(spark, data_dir),
                                       settings.as_of, settings.dead_stock_days)


def inventory_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                      out_dir: str | None = None) -> DataFrame:
    """The inventory KPI summary, written as Parquet (and CSV when enabled)."""
    return publish(spark, inventory_summary_frame(spark, data_dir, settings), "inventory_summary",
                   out_dir, csv=settings.csv_output)


# --- movement analytics ---------------------------------------------------

def daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.daily_movement(timed_movements(spark, data_dir))


def daily_avg_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.daily_avg_peak(timed_movements(spark, data_dir))


def trailing_windows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return movement.trailing_windows(timed_movements(spark, data_dir), settings.trend_window_days)


def movement_trend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return movement.movement_trend(timed_movements(spark, data_dir), settings.trend_window_days)


def movement_summary_frame(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return movement.movement_summary(timed_movements(spark, data_dir), settings.trend_window_days)


def movement_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                     out_dir: str | None = None) -> DataFrame:
    """The movement KPI summary, written as Parquet (and CSV when enabled)."""
    return publish(spark, movement_summary_frame(spark, data_dir, settings), "movement_summary",
                   out_dir, csv=settings.csv_output)


# --- warehouse performance ------------------------------------------------

def site_utilization(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return warehouse.site_utilization(kpi_inventory(spark, data_dir), settings.default_capacity)


def overall_utilization(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return warehouse.overall_utilization(kpi_inventory(spark, data_dir), settings.default_capacity)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.transfer_flows(kpi_movements(spark, data_dir))


def warehouse_summary_frame(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return warehouse.warehouse_summary(kpi_inventory(spark, data_dir), kpi_movements(spark, data_dir),
                                       settings.default_capacity)


def warehouse_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                      out_dir: str | None = None) -> DataFrame:
    """The warehouse summary, written as Parquet."""
    return publish(spark, warehouse_summary_frame(spark, data_dir, settings), "warehouse_summary", out_dir)


# --- financial metrics ----------------------------------------------------

def row_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.row_inventory_value(kpi_inventory(spark, data_dir))


def holding_cost(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return (financial.holding_cost(kpi_inventory(spark, data_dir), settings.holding_cost_rate)
            .select("inventory_id", "product_id", "inventory_value", "annual_holding_cost"))


def value_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.value_pareto(kpi_inventory(spark, data_dir))


def abc_classification(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return financial.abc_classification(kpi_inventory(spark, data_dir), settings.class_a_share,
                                        settings.class_b_share)


def financial_summary_frame(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return financial.financial_summary(kpi_inventory(spark, data_dir), settings.holding_cost_rate,
                                       a=settings.class_a_share, b=settings.class_b_share)


def financial_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                      out_dir: str | None = None) -> DataFrame:
    """The financial summary, written as Parquet."""
    return publish(spark, financial_summary_frame(spark, data_dir, settings), "financial_summary", out_dir)

