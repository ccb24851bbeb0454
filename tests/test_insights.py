import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from ledgerlake.operators import network, orders, trends
from ledgerlake.plans import insights, insights_sql

CASES = [
    ("smoothed_demand", insights_sql.SMOOTHED_DEMAND_SQL),
    ("movement_anomalies", insights_sql.MOVEMENT_ANOMALIES_SQL),
    ("stock_value_cube", insights_sql.STOCK_VALUE_CUBE_SQL),
    ("same_customers", insights_sql.SAME_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, sql):
    assert_same(getattr(insights, name)(spark, data_dir()), duck.sql(sql))


def test_levels_equal_a_day_by_day_loop_over_years(spark):
    rng = random.Random(1)
    sales = {p: {d: rng.randrange(1, 50) for d in rng.sample(range(4000), n)} for p, n in ((1, 900), (2, 3), (3, 1))}
    rows = [(p, "OUT", q, d) for p, days in sales.items() for d, q in days.items()] + [(9, "IN", 1, 4000)]
    frame = spark.createDataFrame(rows, "product_id long, movement_type string, quantity int, day int").selectExpr(
        "*", "cast(date_add(date'2010-01-01', day) as timestamp) modified_date")
    got = {(r.product_id, r.day): r.level for r in trends.smoothed_demand(frame).selectExpr("*", "datediff(date, date'2010-01-01') day").collect()}
    want = {}
    for p, days in sales.items():
        level = None
        for d in range(min(days), 4001):
            level = days[d] if level is None else 0.2 * days.get(d, 0) + 0.8 * level
            if d in days or d == 4000:
                want[p, d] = level
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) <= 1e-9 * v for k, v in want.items())


def test_planted_bulk_issues_are_found(spark):
    """Quantities are about 20 with 30 planted ones above 150; the limit finds all of them and few others."""
    rng = np.random.default_rng(4)
    usual = [(i, i % 3, float(q)) for i, q in enumerate(np.maximum(1, rng.normal(20, 5, 6000)).round(2))]
    planted = [(10_000 + i, i % 3, 150.0 + i) for i in range(30)]
    found = {r.movement_id for r in trends.movement_anomalies(spark.createDataFrame(
        usual + planted + [(1, None, 9.0), (2, 1, None)], "movement_id long, product_id long, quantity double").selectExpr(
        "movement_id", "product_id", "cast(quantity as decimal(18,4)) quantity")).collect()}
    assert {i for i, *_ in planted} <= found and len(found) - 30 <= 12


def test_trailing_products_are_close_to_the_exact_numbers(spark, duck):
    got = {(r.warehouse_id, r.date): r.products_30d for r in insights.distinct_products_moved(spark, data_dir()).collect()}
    want = {r[:2]: r[2] for r in duck.sql(insights_sql.DISTINCT_PRODUCTS_MOVED_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(2, n / 10) for k, n in want.items())
    assert np.mean([abs(got[k] - n) / n for k, n in want.items() if n]) <= 0.02


def test_a_new_day_is_added_to_stored_summaries(spark, tmp_path):
    table, many = str(tmp_path / "days"), 40_000
    rows = spark.range(many).selectExpr("id product_id", "1L from_warehouse_id", "cast(null as long) to_warehouse_id",
                                        "timestamp'2025-01-01' + make_interval(0, 0, 0, cast(id % 2 as int)) created_at")
    insights.add_product_days(rows.where("created_at < '2025-01-02'"), table)
    stored = insights.add_product_days(rows.where("created_at >= '2025-01-02'").repartition(7), table)
    both = trends.products_between(stored, "2025-01-01", "2025-01-02").head().products
    assert abs(both - many) < 0.04 * many
    assert abs(trends.products_between(stored, "2025-01-02", "2025-01-09").head().products - many / 2) < 0.02 * many
    again = insights.add_product_days(rows.orderBy(F.rand(3)).repartition(5), table)  # delivered again in another order
    assert trends.products_between(again, "2025-01-01", "2025-01-02").head().products == both


def test_importance_equals_a_matrix_computation(spark):
    lanes = [(1, 2, 5.0), (2, 3, 1.0), (2, 1, 3.0), (3, 3, 9.0), (5, 2, 2.0), (1, 4, 0.5), (4, 9, 0.0)]
    sites = [1, 2, 3, 4, 5]
    moves = np.zeros((5, 5))
    for a, b, q in lanes:
        if a != b and q > 0:
            moves[sites.index(a), sites.index(b)] = q
    out = moves.sum(axis=1, keepdims=True)
    step = np.where(out > 0, 0.85 * moves / np.where(out > 0, out, 1) + 0.15 / 5, 1 / 5)
    want = np.linalg.matrix_power(step, 400)[0]
    got = {r.warehouse_id: r.importance for r in network.importance(spark.createDataFrame(lanes, "src long, dst long, quantity double")).collect()}
    assert sorted(got) == sites and np.allclose([got[s] for s in sites], want, atol=1e-9)
    one = network.importance(spark.createDataFrame([(1, 2, 7.0)], "src long, dst long, quantity double")).collect()
    assert {r.warehouse_id: round(r.importance, 6) for r in one} == {1: 0.350877, 2: 0.649123}
    assert network.importance(spark.createDataFrame([], "src long, dst long, quantity double")).collect() == []


def test_sets_of_products_equal_a_plain_count(spark):
    rng = random.Random(2)
    baskets = [{min(12, int(rng.paretovariate(0.6))) for _ in range(rng.randrange(1, 7))} for _ in range(300)]
    lines = [(o, p) for o, basket in enumerate(baskets) for p in basket for _ in range(rng.randrange(1, 3))]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    want = {s: (n, n / 300 / np.prod([counts[p,] / 300 for p in s])) for s, n in counts.items() if n >= 10 and len(s) > 1}
    got = {tuple(r.products): (r.orders, r.lift) for r in orders.products_sold_together(
        spark.createDataFrame(lines, "sales_order_id long, product_id long")).collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[s], want[s]) for s in want)
    assert orders.products_sold_together(spark.createDataFrame([], "sales_order_id long, product_id long")).collect() == []


def test_more_orders_take_more_tasks_not_larger_ones(spark, monkeypatch):
    sizes = []

    class Recorded(orders.FPGrowth):
        def _fit(self, baskets):
            sizes.append((self.getNumPartitions(), max(baskets.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())))
            return super()._fit(baskets)

    monkeypatch.setattr(orders, "FPGrowth", Recorded)
    lines = spark.range(4000).selectExpr("id div 2 as sales_order_id", "id % 2 as product_id")
    assert [(r.products, r.orders, r.lift) for r in orders.products_sold_together(lines, orders_per_task=100).collect()] == [([0, 1], 2000, 1.0)]
    assert sizes[0][0] == 21 and sizes[0][1] < 200


def changes(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spellings_equal_comparing_every_pair(spark):
    rng, words = random.Random(3), ["kalo", "merfe", "trading", "éclair", "north", "supply", "co", "of", "a"]
    names = [" ".join(rng.choices(words, k=rng.randrange(1, 6))) for _ in range(150)]
    for name in list(names):
        letters = list(name)
        for _ in range(rng.randrange(4)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "e", " ", "AB"])
        names.append("".join(letters))
    names += ["", " ", "\tKalo  Merfe\n"]
    counts, form = Counter(names), {n: " ".join(n.lower().split()) for n in names}
    want = {(a, b, d, counts[a], counts[b]) for a, b in combinations(sorted(counts), 2)
            if 10 * (d := changes(form[a], form[b])) <= max(len(form[a]), len(form[b]))}
    got = orders.same_customers(spark.createDataFrame([(n,) for n in [*names, None]], "customer_name string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
