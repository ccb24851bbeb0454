"""The jobs against reference SQL on the small tables full of nulls, repeats and repeated keys."""

import os

import duckdb
import pytest

from compare import assert_same
from conftest import data_root
from ledgerlake.plans import governance, governance_sql, kpis, kpis_sql, ledger, ledger_sql, supply, supply_sql
from ledgerlake.schemas import EXTRA_TABLE_DDL, TABLES

ODD = os.path.join(data_root(), "odd")

CASES = [
    (kpis.inventory_summary, kpis_sql.INVENTORY_SUMMARY_SQL),
    (kpis.movement_summary, kpis_sql.MOVEMENT_SUMMARY_SQL),
    (kpis.warehouse_summary, kpis_sql.WAREHOUSE_SUMMARY_SQL),
    (kpis.financial_summary, kpis_sql.FINANCIAL_SUMMARY_SQL),
    (ledger.validate_movements, ledger_sql.VALIDATE_MOVEMENTS_SQL),
    (ledger.stock_balances_skip, ledger_sql.STOCK_BALANCES_SKIP_SQL),
    (ledger.stock_upsert, ledger_sql.STOCK_UPSERT_SQL),
    (ledger.stock_valuation, ledger_sql.STOCK_VALUATION_SQL),
    (ledger.stock_reconciliation, ledger_sql.STOCK_RECONCILIATION_SQL),
    (governance.integrity_audit, governance_sql.INTEGRITY_AUDIT_SQL),
    (governance.category_tree_paths, governance_sql.CATEGORY_TREE_PATHS_SQL),
    (supply.supplier_lead_times, supply_sql.SUPPLIER_LEAD_TIMES_SQL),
    (supply.safety_stock_plan, supply_sql.SAFETY_STOCK_PLAN_SQL),
    (supply.transfer_proposals, supply_sql.TRANSFER_PROPOSALS_SQL),
    (supply.closing_restatements, supply_sql.CLOSING_RESTATEMENTS_SQL),
]


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*TABLES, *EXTRA_TABLE_DDL]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ODD}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables next to the scale folders")
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, odd_duck, job, sql):
    assert_same(job(spark, ODD), odd_duck.sql(sql))
