from decimal import Decimal

import pytest

from conftest import data_dir
from compare import assert_same
from ledgerlake.operators import planning as ops
from ledgerlake.plans import planning, planning_sql

CASES = [
    ("layer_aging", planning_sql.LAYER_AGING_SQL),
    ("stock_turnover_by_warehouse", planning_sql.STOCK_TURNOVER_BY_WAREHOUSE_SQL),
    ("open_order_exposure", planning_sql.OPEN_ORDER_EXPOSURE_SQL),
    ("demand_forecast_baseline", planning_sql.DEMAND_FORECAST_BASELINE_SQL),
    ("stockout_periods", planning_sql.STOCKOUT_PERIODS_SQL),
    ("order_allocation", planning_sql.ORDER_ALLOCATION_SQL),
    ("category_sales", planning_sql.CATEGORY_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_planning_job_matches_reference_sql(spark, duck, name, sql):
    assert_same(getattr(planning, name)(spark, data_dir()), duck.sql(sql))


def test_demand_baseline_of_one_sale_in_a_year(spark):
    rows = spark.createDataFrame([(1, "Sale", 10, "2024-01-01"), (2, "in", 5, "2024-12-31"), (None, "out", 3, "2023-01-01")],
                                 "product_id long, movement_type string, quantity int, day string")
    got = ops.demand_baseline(rows.selectExpr("*", "cast(day as timestamp) modified_date")).collect()
    assert {r.product_id for r in got} == {1} and len(got) == 84 and sum(r.days for r in got) == 366
    assert {(r.month, r.weekday, r.days): r.baseline_qty for r in got if r.baseline_qty} == {(1, 1, 5): 2.0}


def test_draft_orders_cover_the_shortages(spark, duck):
    got = planning.draft_purchase_orders(spark, data_dir())
    assert_same(got.drop("purchase_order_id"), duck.sql(planning_sql.DRAFT_ORDER_LINES_SQL))
    orders = got.select("purchase_order_id", "supplier_id", "warehouse_id").distinct()
    assert orders.count() == orders.select("purchase_order_id").distinct().count() == orders.drop("purchase_order_id").distinct().count()
    used = duck.sql("SELECT max(purchase_order_id) FROM purchase_orders").fetchall()[0][0]
    assert got.agg({"purchase_order_id": "min"}).first()[0] > used


def test_allocation_on_the_new_snapshot_gives_the_same(spark):
    stock = spark.createDataFrame([(1, 1, Decimal(7), Decimal(3)), (1, 2, Decimal(-4), Decimal(1))], "product_id long, warehouse_id long, quantity decimal(18,4), reserved_quantity decimal(18,4)")
    lines = spark.createDataFrame([(i + 1, i + 1, 1, Decimal(q)) for i, q in enumerate([6, 6, 2, 5])], "sod_id long, sales_order_id long, product_id long, quantity decimal(18,4)")
    lines = lines.selectExpr("*", "cast(null as decimal(18,4)) shipped_quantity")
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, None)], "sales_order_id long, warehouse_id long").selectExpr(
        "*", "'CONFIRMED' status", "date'2025-01-01' order_date")
    got = ops.allocate_orders(stock, lines, orders)
    assert {r.sod_id: int(r.allocated_qty) for r in got.collect()} == {1: 6, 2: 4, 3: 0, 4: 0}
    after = ops.reserve(stock, got)
    assert sorted((int(r.quantity), int(r.reserved_quantity)) for r in after.collect()) == [(-3, 0), (0, 10)]
    assert got.exceptAll(ops.allocate_orders(after, lines, orders)).isEmpty()


def test_stockout_periods_of_one_key(spark):
    legs = spark.createDataFrame([(d, Decimal(q)) for d, q in ((1, 10), (3, -10), (4, -2), (6, 5))], "day int, delta decimal(18,4)").selectExpr(
        "1L product_id", "1L warehouse_id", "delta", "timestamp'2025-01-01' + make_interval(0, 0, 0, day - 1) moved_at")
    rows = [(r.started_at.day, r.ended_at.day, int(r.lowest_balance)) for r in ops.stockout_periods(legs).collect()]
    assert rows == [(3, 6, -2)]


def test_categories_in_a_cycle_cover_each_other(spark):
    from ledgerlake.operators.hierarchy import covered_nodes
    nodes = spark.createDataFrame([(1, None), (4, 1), (9, 4), (5, 6), (6, 5), (7, 99)], "id long, up long")
    got = {(r.ancestor, r.node) for r in covered_nodes(nodes, "id", "up").collect()}
    assert got == {(1, 1), (1, 4), (1, 9), (4, 4), (4, 9), (9, 9), (5, 5), (5, 6), (6, 5), (6, 6), (7, 7)}


def test_more_stock_changes_take_more_tasks_not_larger_ones(spark, monkeypatch):
    sizes, sums = [], ops.keyed_running_sums

    def recorded(rows, *rest):
        sizes.extend(rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())
        return sums(rows, *rest)

    monkeypatch.setattr(ops, "keyed_running_sums", recorded)
    legs = spark.range(6000).selectExpr("id % 300 as product_id", "1L as warehouse_id", "timestamp_seconds(id * 60) as moved_at",
                                        "cast(if(id div 300 % 2 = 0, -1, 1) as decimal(18,4)) as delta")
    # Every product is out of stock at once and never has more than none.
    assert {(r.product_id, r.ended_at, int(r.lowest_balance)) for r in ops.stockout_periods(legs, rows_per_task=500).collect()} == {
        (i, None, -1) for i in range(300)}
    assert len(sizes) == 13 and sum(sizes) == 6000 and max(sizes) < 1500
