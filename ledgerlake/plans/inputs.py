"""The standard inputs of the jobs, read from a folder of inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleaning, versions
from ledgerlake.sources.tables import read_table


def kpi_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current site inventory rows, cleaned (null or NaN quantity and cost read as 0)."""
    return cleaning.clean_inventory(versions.current_inventory(read_table(spark, data_dir, "site_inventory")))


def kpi_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current movements with a product, null quantity read as 0."""
    return cleaning.clean_movements(versions.current_movements(read_table(spark, data_dir, "stock_movements")))


def timed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current movements with a product and a modification time, with ``event_time``."""
    return cleaning.resolve_event_time(kpi_movements(spark, data_dir), "modified_date")


def current_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every movement, uncleaned."""
    return versions.current_movements(read_table(spark, data_dir, "stock_movements"))
