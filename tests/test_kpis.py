import pytest

from conftest import data_dir
from compare import assert_same
from ledgerlake.plans import kpis, kpis_sql

CASES = [
    ("clean_movements", kpis_sql.CLEAN_MOVEMENTS_SQL),
    ("clean_inventory", kpis_sql.CLEAN_INVENTORY_SQL),
    ("resolve_event_time", kpis_sql.RESOLVE_EVENT_TIME_SQL),
    ("outbound_movements", kpis_sql.OUTBOUND_MOVEMENTS_SQL),
    ("normalize_columns", kpis_sql.NORMALIZE_COLUMNS_SQL),
    ("product_stock_value", kpis_sql.PRODUCT_STOCK_VALUE_SQL),
    ("outbound_quantity", kpis_sql.OUTBOUND_QUANTITY_SQL),
    ("turnover_ratio", kpis_sql.TURNOVER_RATIO_SQL),
    ("days_on_hand", kpis_sql.DAYS_ON_HAND_SQL),
    ("movement_recency", kpis_sql.MOVEMENT_RECENCY_SQL),
    ("dead_stock", kpis_sql.DEAD_STOCK_SQL),
    ("inventory_summary", kpis_sql.INVENTORY_SUMMARY_SQL),
    ("daily_movement", kpis_sql.DAILY_MOVEMENT_SQL),
    ("daily_avg_peak", kpis_sql.DAILY_AVG_PEAK_SQL),
    ("trailing_windows", kpis_sql.TRAILING_WINDOWS_SQL),
    ("movement_trend", kpis_sql.MOVEMENT_TREND_SQL),
    ("movement_summary", kpis_sql.MOVEMENT_SUMMARY_SQL),
    ("site_utilization", kpis_sql.SITE_UTILIZATION_SQL),
    ("overall_utilization", kpis_sql.OVERALL_UTILIZATION_SQL),
    ("transfer_flows", kpis_sql.TRANSFER_FLOWS_SQL),
    ("warehouse_summary", kpis_sql.WAREHOUSE_SUMMARY_SQL),
    ("row_inventory_value", kpis_sql.ROW_INVENTORY_VALUE_SQL),
    ("holding_cost", kpis_sql.HOLDING_COST_SQL),
    ("value_pareto", kpis_sql.VALUE_PARETO_SQL),
    ("abc_classification", kpis_sql.ABC_CLASSIFICATION_SQL),
    ("financial_summary", kpis_sql.FINANCIAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_kpi_job_matches_reference_sql(spark, duck, name, sql):
    assert_same(getattr(kpis, name)(spark, data_dir()), duck.sql(sql))
