"""Streaming jobs over the movement table of a data folder.

The movement table is read as a file stream, so every file added to it later
is picked up by the next run; each job keeps its checkpoint and output under
the shared output folder and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import ledger
from ledgerlake.plans.settings import DEFAULT, Settings
from ledgerlake.session import run_folder
from ledgerlake.sources.files import is_directory
from ledgerlake.sources.tables import read_table, table_path
from ledgerlake.streaming import movements as streaming


def movement_feed(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The movement table as a file stream (a single file or a folder of part files)."""
    path = table_path(data_dir, "stock_movements")
    if is_directory(spark, path):
        return streaming.movement_stream(spark, path, files_per_trigger=files_per_trigger)
    return streaming.movement_stream(spark, data_dir, pattern=path.rsplit("/", 1)[-1],
                                     files_per_trigger=files_per_trigger)


def stream_ingest_movements(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the feed file by file into a cleaned Parquet table; resumable from its checkpoint."""
    work_dir = work_dir or run_folder(spark, "stream_ingest_movements")
    streaming.ingest_movements(movement_feed(spark, data_dir), f"{work_dir}/movements", f"{work_dir}/checkpoint")
    return spark.read.schema(read_table(spark, data_dir, "stock_movements").schema).parquet(f"{work_dir}/movements")


def stream_stock_balances(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Balances kept current from the streamed feed (every leg nets; corrections replace versions)."""
    work_dir = work_dir or run_folder(spark, "stream_stock_balances")
    streaming.balance_stream(movement_feed(spark, data_dir), read_table(spark, data_dir, "products"),
                             read_table(spark, data_dir, "warehouses"), work_dir, f"{work_dir}/checkpoint")
    return streaming.read_table_log(spark, f"{work_dir}/balances", streaming.balance_schema())


def stream_stock_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The stored stock snapshot with the streamed feed applied (trigger rule)."""
    work_dir = work_dir or run_folder(spark, "stream_stock_upsert")
    snapshot = ledger.latest_snapshot(read_table(spark, data_dir, "stock_levels")).select(
        *ledger.KEY, "quantity", "reserved_quantity", "reorder_point", "safety_stock", "last_movement_at")
    streaming.upsert_stream(movement_feed(spark, data_dir), snapshot, read_table(spark, data_dir, "products"),
                            read_table(spark, data_dir, "warehouses"), work_dir, f"{work_dir}/checkpoint")
    return streaming.read_upserted(spark, snapshot, work_dir)


def stream_audit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                 work_dir: str | None = None) -> DataFrame:
    """Audit rows for accepted movement versions and changed balances."""
    work_dir = work_dir or run_folder(spark, "stream_audit")
    streaming.audit_stream(movement_feed(spark, data_dir), read_table(spark, data_dir, "products"),
                           read_table(spark, data_dir, "warehouses"), f"{work_dir}/out", f"{work_dir}/checkpoint",
                           settings.audit_user)
    return streaming.read_audit(spark, f"{work_dir}/out")


def stock_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts for products that stay out of stock in a warehouse for seven days, raised while the feed streams in."""
    work_dir = work_dir or run_folder(spark, "stock_alerts")
    streaming.alert_stream(movement_feed(spark, data_dir), read_table(spark, data_dir, "products"),
                           read_table(spark, data_dir, "warehouses"), work_dir, f"{work_dir}/checkpoint")
    return streaming.read_alerts(spark, work_dir)
