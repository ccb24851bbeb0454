"""Supply jobs against reference SQL, worked examples and plain loops."""

import os
import random
import shutil
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, assert_same_frames
from conftest import data_dir
from ledgerlake.operators import closings, ledger, scans, supply, tracing
from ledgerlake.plans import supply as jobs
from ledgerlake.plans import supply_sql
from ledgerlake.plans.ledger import ledger_legs
from ledgerlake.sources.tables import read_table

CASES = [
    ("supplier_lead_times", supply_sql.SUPPLIER_LEAD_TIMES_SQL),
    ("safety_stock_plan", supply_sql.SAFETY_STOCK_PLAN_SQL),
    ("transfer_proposals", supply_sql.TRANSFER_PROPOSALS_SQL),
    ("closing_restatements", supply_sql.CLOSING_RESTATEMENTS_SQL),
]
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
MOVEMENT_DDL = ("movement_id long, product_id long, movement_type string, from_warehouse_id long, to_warehouse_id long, "
                "quantity decimal(18,4), unit_cost decimal(18,4), created_at timestamp, modified_date timestamp")


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir()), duck.sql(sql))


def test_lead_times_of_one_supplier(spark):
    days = {1: 3, 2: 5, 3: 9, 4: 20, 5: -1}
    orders = spark.createDataFrame([(i, 7, 1, "RECEIVED", date(2025, 1, 10)) for i in days] + [(6, 7, 1, "received", date(2025, 1, 10))],
                                   "purchase_order_id long, supplier_id long, warehouse_id long, status string, order_date date")
    receipts = spark.createDataFrame([(i, T0 + timedelta(days=9 + d, hours=23)) for i, d in days.items()] + [(4, T0), (None, T0), (6, T0), (99, None)],
                                     "purchase_order_id long, received_at timestamp")
    assert [tuple(r) for r in supply.lead_times(orders, receipts).collect()] == [(7, 1, 4, 5, 20)]


def test_safety_stock_of_four_days(spark):
    # Product 2 marks the first and the last day of the history.
    issues = spark.createDataFrame([(1, 1, Decimal(4), T0 + timedelta(days=1)), (2, 1, Decimal(1), T0), (2, 1, Decimal(1), T0 + timedelta(days=3)),
                                    (3, 1, Decimal(1), T0)], "product_id long, from_warehouse_id long, quantity decimal(18,4), created_at timestamp")
    products = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "product_id long, supplier_id long")
    lead = spark.createDataFrame([(5, 1, 2), (6, 1, 5)], "supplier_id long, warehouse_id long, p90_days int")
    got = {r.product_id: r for r in supply.safety_stock(issues, products, lead).collect()}
    assert got[1].lead_days == 2 and got[1].peak_qty == 4
    assert got[1].reorder_point == pytest.approx(8 / 3) and got[1].safety_stock == pytest.approx(4 / 3)
    assert tuple(got[2])[2:] == (5, None, None, None) and tuple(got[3])[2:] == (None,) * 4


def test_transfers_fill_the_largest_shortage_first(spark):
    stock = spark.createDataFrame([(1, w, Decimal(q), Decimal(10), None) for w, q in [(1, 20), (2, 14), (3, 4), (4, 5), (5, 10)]],
                                  "product_id long, warehouse_id long, quantity decimal(18,4), reorder_point decimal(18,4), safety_stock decimal(18,4)")
    moves = [tuple(r)[1:] for r in supply.transfer_proposals(stock).collect()]
    assert sorted(moves) == [(1, 3, 6), (1, 4, 4), (2, 4, 1)]
    after = {r.warehouse_id: r.quantity for r in stock.collect()}
    for source, target, quantity in moves:
        after[source] -= quantity
        after[target] += quantity
    done = spark.createDataFrame([(1, w, q, Decimal(10), None) for w, q in after.items()], stock.schema)
    assert supply.transfer_proposals(done).isEmpty()


def test_a_late_issue_restates_the_month_it_happened_in(spark):
    day = lambda month, d: datetime(2025, month, d, tzinfo=timezone.utc)
    rows = [(1, 1, "IN", None, 1, Decimal(10), None, day(1, 5), day(1, 5)), (2, 1, "OUT", 1, None, Decimal(5), None, day(1, 30), day(2, 3)),
            (3, 1, "IN", None, 2, Decimal(1), None, day(3, 1), None)]
    movements = spark.createDataFrame(rows + [rows[1], rows[2]], MOVEMENT_DDL)
    got = closings.closing_restatements(movements, spark.createDataFrame([(1,)], "product_id long"), spark.createDataFrame([(1,), (2,)], "warehouse_id long"))
    assert [tuple(r) for r in got.collect()] == [(date(2025, 1, 1), 1, 1, 10, 5, -5)]


def test_products_entered_twice_are_merged(spark, tmp_path):
    source, target = f"{tmp_path}/source", f"{tmp_path}/merged"
    os.makedirs(source)
    for table in jobs.PRODUCT_TABLES:
        shutil.copy(f"{data_dir()}/{table}.parquet", source)
    # Products 1, 7 and 9 are one; inner blanks keep 12 apart.
    sku = F.when(F.col("product_id") == 1, "Ab-1").when(F.col("product_id") == 7, "ab-1 ").when(F.col("product_id") == 9, "\t AB-1\n").when(
        F.col("product_id") == 12, "Ab -1").otherwise(F.col("sku"))
    read_table(spark, data_dir(), "products").withColumn("sku", sku).write.parquet(f"{source}/products.parquet")
    got = jobs.merge_duplicate_products(spark, source, target)
    with duckdb.connect() as con:
        for table in ("products", *jobs.PRODUCT_TABLES):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}/{table}.parquet{'/*.parquet' if table == 'products' else ''}'")
        assert_same(got, con.sql(supply_sql.DOUBLED_PRODUCTS_SQL))
    gone = {r.product_id: r.kept_id for r in got.collect()}
    assert gone == {7: 1, 9: 1} and jobs.merge_duplicate_products(spark, target).isEmpty()
    for table in jobs.PRODUCT_TABLES:
        before, after = (read_table(spark, d, table) for d in (source, target))
        assert before.replace(gone, subset=["product_id"]).exceptAll(after).isEmpty() and before.count() == after.count()
    assert_same_frames(read_table(spark, target, "products"), read_table(spark, source, "products").where("product_id not in (7, 9)"))


def trace(legs):
    """Plain loop: warehouses hold queues of [origin, quantity], and transfers carry what they took."""
    queues, carried, out = defaultdict(list), {}, defaultdict(Decimal)
    for leg in sorted(legs, key=lambda r: (r.moved_at, r.movement_id, r.leg_no)):
        queue = queues[leg.product_id, leg.warehouse_id]
        if leg.delta > 0:
            queue.extend(carried.pop(leg.movement_id, [[leg.movement_id, leg.delta]]))
            continue
        need, took = -leg.delta, []
        while need and queue:
            part = min(need, queue[0][1])
            took.append([queue[0][0], part])
            need -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.pop(0)
        if need:
            took.append([None, need])
        if leg.movement_type == "TRANSFER":
            carried[leg.movement_id] = took
        else:
            for origin, part in took:
                out[leg.movement_id, origin, leg.product_id] += part
    return dict(out)


def traced(df):
    rows = df.collect()
    found = {(r.issue_id, r.origin_id, r.product_id): r.quantity for r in rows}
    assert len(found) == len(rows)
    return found


def test_trace_equals_a_plain_loop_on_the_ledger(spark):
    assert traced(jobs.receipt_trace(spark, data_dir())) == trace(ledger_legs(spark, data_dir()).collect())


def test_trace_through_long_chains_of_transfers(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        kind = rng.choices(["IN", "OUT", "TRANSFER", "ADJUSTMENT"], [2, 1, 8, 1])[0]
        source, target = rng.randint(1, 3), rng.randint(1, 3)
        rows.append((i, 1, kind, None if kind == "IN" else source, target if kind in ("IN", "TRANSFER") or i % 2 else None,
                     Decimal(rng.randint(1, 300)) / 10, None, T0 + timedelta(minutes=i // 3), None))
    legs = ledger.movement_legs(spark.createDataFrame(rows, MOVEMENT_DDL))
    want = trace(legs.collect())
    assert traced(tracing.receipt_trace(legs)) == want and traced(tracing.receipt_trace(legs, 60, 20)) == want


def test_common_stretches_equal_comparing_all_pairs(spark):
    rng = random.Random(3)

    def side():
        rows = []
        for key in range(4):
            cuts = sorted(rng.sample(range(200), 40))
            rows += [(key, a, b, f"{key}-{a}") for a, b in zip(cuts, cuts[1:]) if rng.random() < 0.7]
        return rows
    left, right = side(), side()
    want = sorted((k, max(a, c), min(b, d), x, y) for k, a, b, x in left for j, c, d, y in right if k == j and max(a, c) < min(b, d))
    ddl = "key long, lo long, hi long, name string"
    got = scans.common_stretches(spark.createDataFrame(left, ddl), spark.createDataFrame(right, ddl), ["key"])
    assert sorted((r.key, r.lo, r.hi, r.l.name, r.r.name) for r in got.collect()) == want
