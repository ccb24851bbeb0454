import pytest

from compare import assert_same
from conftest import data_dir
from ledgerlake.plans import governance, governance_sql, ledger, ledger_sql

CASES = [
    (ledger.cost_layers, ledger_sql.COST_LAYERS_SQL),
    (ledger.valuation_from_ledger, ledger_sql.VALUATION_FROM_LEDGER_SQL),
    (governance.audit_trail, governance_sql.AUDIT_TRAIL_SQL),
    (governance.conform_table, governance_sql.CONFORM_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck.sql(sql))
