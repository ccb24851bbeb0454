import pytest

from conftest import data_dir
from compare import assert_same
from ledgerlake.plans import ledger, ledger_sql

CASES = [
    ("validate_movements", ledger_sql.VALIDATE_MOVEMENTS_SQL),
    ("legs_in", ledger_sql.LEGS_IN_SQL),
    ("legs_out", ledger_sql.LEGS_OUT_SQL),
    ("legs_transfer", ledger_sql.LEGS_TRANSFER_SQL),
    ("legs_adjustment", ledger_sql.LEGS_ADJUSTMENT_SQL),
    ("stock_balances_create", ledger_sql.STOCK_BALANCES_CREATE_SQL),
    ("stock_balances_skip", ledger_sql.STOCK_BALANCES_SKIP_SQL),
    ("stock_balances_as_of", ledger_sql.STOCK_BALANCES_AS_OF_SQL),
    ("post_movements", ledger_sql.POST_MOVEMENTS_SQL),
    ("stock_upsert", ledger_sql.STOCK_UPSERT_SQL),
    ("record_movements", ledger_sql.RECORD_MOVEMENTS_SQL),
    ("transfer_expansion", ledger_sql.TRANSFER_EXPANSION_SQL),
    ("stock_reconciliation", ledger_sql.STOCK_RECONCILIATION_SQL),
    ("reorder_check", ledger_sql.REORDER_CHECK_SQL),
    ("valuation_fifo", ledger_sql.VALUATION_FIFO_SQL),
    ("valuation_lifo", ledger_sql.VALUATION_LIFO_SQL),
    ("valuation_avg", ledger_sql.VALUATION_AVG_SQL),
    ("valuation_weighted_avg", ledger_sql.VALUATION_WEIGHTED_AVG_SQL),
    ("stock_valuation", ledger_sql.STOCK_VALUATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ledger_job_matches_reference_sql(spark, duck, name, sql):
    assert_same(getattr(ledger, name)(spark, data_dir()), duck.sql(sql))


def test_validation_quarantines_rejects_and_strict_mode_fails_fast(spark, tmp_path):
    from pyspark.sql import functions as F
    from ledgerlake.operators.ledger import MovementRejected
    out = str(tmp_path / "run")
    result = ledger.validate_movements(spark, data_dir(), out_dir=out)
    quarantine = spark.read.parquet(*[str(p) for p in (tmp_path / "run" / "quarantine").iterdir()])
    assert quarantine.count() == result.filter(~F.col("valid")).count() > 0
    assert quarantine.filter(F.col("reject_reason").isNull()).isEmpty()
    with pytest.raises(MovementRejected):
        ledger.validate_movements(spark, data_dir(), strict=True, out_dir=str(tmp_path / "strict"))
