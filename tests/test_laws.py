"""Laws the jobs must obey, checked on the sf0.01 tables and on small made-up frames."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.operators import cleaning, ids, ledger, valuation
from ledgerlake.plans import governance
from ledgerlake.plans import ledger as ledger_jobs
from ledgerlake.plans.inputs import current_movements


def _same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_normalize_columns_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(1, 2.0)], "` Product_ID ` bigint, `QUANTITY` double")
    once = cleaning.normalize_columns(df)
    twice = cleaning.normalize_columns(once)
    assert once.columns == ["product_id", "quantity", "unit_cost"]
    assert twice.columns == once.columns and _same_multiset(once, twice)


def test_outbound_ignores_case_but_not_spaces(spark):
    # Made-up movement types for the test.
    df = spark.createDataFrame([("OUT",), ("Out",), ("SALE",), (" OUT",), ("issue",), ("TRANSFER",), (None,)],
                               "movement_type string")
    kept = sorted(r[0] for r in cleaning.outbound_movements(df).collect())
    assert kept == ["OUT", "Out", "SALE"]


def test_transfers_conserve_stock(spark):
    legs = ledger_jobs.ledger_legs(spark, data_dir())
    total = ledger.balances_create(legs).agg(F.sum("quantity")).first()[0]
    non_transfer = legs.filter(F.col("movement_type") != "TRANSFER").agg(F.sum("delta")).first()[0]
    assert total == non_transfer


def test_balances_as_of_after_everything_equal_create(spark):
    legs = ledger_jobs.ledger_legs(spark, data_dir())
    late = ledger.balances_as_of(legs, "2100-01-01T00:00:00Z")
    assert _same_multiset(late, ledger.balances_create(legs))


def test_fifo_equals_lifo_when_layers_cover_stock(spark):
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    batches = spark.createDataFrame(
        [(i, 1, 1, Decimal(10), Decimal(q), None if c is None else Decimal(c), t0 + timedelta(days=i))
         for i, (q, c) in enumerate([(4, "1.5"), (0, "9"), (6, "2.25"), (5, None)], start=1)],
        "batch_id bigint, product_id bigint, warehouse_id bigint, received_qty decimal(18,4), "
        "remaining_qty decimal(18,4), unit_cost decimal(18,4), received_at timestamp")
    stock = spark.createDataFrame([(1, 1, 1, Decimal(15))], "stock_id bigint, product_id bigint, "
                                  "warehouse_id bigint, quantity decimal(18,4)")
    fifo = valuation.valuation_fifo(stock, batches).first()["total_value"]
    lifo = valuation.valuation_lifo(stock, batches).first()["total_value"]
    assert fifo == lifo == Decimal("19.5")


def test_assign_ids_do_not_depend_on_partitioning(spark):
    base = governance.assign_ids(spark, data_dir())
    shuffled = ids.assign_ids(current_movements(spark, data_dir()).select("movement_id", "created_at")
                              .repartition(7, "movement_id"), [("created_at", True), ("movement_id", True)],
                              start=1).select("movement_id", "new_id")
    assert _same_multiset(base, shuffled)
    n = base.count()
    assert base.agg(F.min("new_id"), F.max("new_id")).first() == (1, n)
