"""Reference SQL (DuckDB dialect) for the extract, sink and streaming jobs, over the tables registered as views."""

from ledgerlake.plans.kpis_sql import CLEAN_MOVEMENTS_SQL, CURRENT_MOVEMENTS
from ledgerlake.plans.ledger_sql import STOCK_BALANCES_CREATE_SQL

HIGH_WATER_MARKS_SQL = """
SELECT 'site_inventory' AS source, max(last_updated) AS cursor FROM site_inventory
UNION ALL
SELECT 'stock_movements', max(modified_date) FROM stock_movements"""

MOVEMENTS_INCREMENTAL_LOAD_SQL = "WITH " + CURRENT_MOVEMENTS + "\nSELECT * FROM cur_mov"

INVENTORY_INCREMENTAL_LOAD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC) AS rn
  FROM site_inventory WHERE last_updated >= TIMESTAMPTZ '2025-12-25 00:00:00+00') WHERE rn = 1"""

SINK_PARQUET_SQL = "SELECT * FROM stock_movements"

SINK_CSV_SQL = "SELECT * FROM sales_orders"

STREAM_INGEST_MOVEMENTS_SQL = CLEAN_MOVEMENTS_SQL

STREAM_STOCK_BALANCES_SQL = STOCK_BALANCES_CREATE_SQL
