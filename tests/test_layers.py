"""Cost layers and valuation checked against plain loops and hand-worked scenarios."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.operators import layers, ledger, scans, valuation
from ledgerlake.plans import ledger as ledger_jobs

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
MOVEMENT_DDL = ("movement_id bigint, product_id bigint, movement_type string, from_warehouse_id bigint, "
                "to_warehouse_id bigint, quantity decimal(18,4), unit_cost decimal(18,4), created_at timestamp")


def _movements(spark, rows):
    data = [(i + 1, 1, t, f, to, Decimal(q), None if c is None else Decimal(c), T0 + timedelta(hours=i))
            for i, (t, f, to, q, c) in enumerate(rows)]
    return spark.createDataFrame(data, MOVEMENT_DDL)


def simulate_layers(legs):
    """Plain loop: each credit opens a layer; debits take from the oldest open layers; shortages vanish."""
    by_key = defaultdict(list)
    for leg in legs:
        by_key[(leg["product_id"], leg["warehouse_id"])].append(leg)
    out = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r["moved_at"], r["movement_id"], r["leg_no"]))
        open_layers = []
        for r in rows:
            if r["delta"] > 0:
                layer = {"movement_id": r["movement_id"], "received_qty": r["delta"], "remaining_qty": r["delta"],
                         "consumed_at": None}
                open_layers.append(layer)
                out[(key, r["movement_id"])] = layer
            else:
                need = -r["delta"]
                for layer in open_layers:
                    if need <= 0:
                        break
                    if layer["remaining_qty"] == 0:
                        continue
                    take = min(need, layer["remaining_qty"])
                    layer["remaining_qty"] -= take
                    need -= take
                    if layer["remaining_qty"] == 0:
                        layer["consumed_at"] = r["moved_at"]
    return out


def _layers_by_key(df):
    return {((r["product_id"], r["warehouse_id"]), r["movement_id"]): r for r in df.collect()}


def test_layers_example_in_out_in(spark):
    mv = _movements(spark, [("IN", None, 1, "10", "1"), ("OUT", 1, None, "15", None), ("IN", None, 1, "10", "2")])
    got = _layers_by_key(layers.cost_layers(ledger.movement_legs(mv)))
    assert [got[((1, 1), m)]["remaining_qty"] for m in (1, 3)] == [Decimal("0"), Decimal("10")]
    assert got[((1, 1), 1)]["consumed_at"] == (T0 + timedelta(hours=1)).replace(tzinfo=None)
    assert got[((1, 1), 3)]["consumed_at"] is None


def test_layers_and_balances_match_plain_loop_on_ledger(spark):
    legs = ledger_jobs.ledger_legs(spark, data_dir())
    rows = [r.asDict() for r in legs.collect()]
    want = simulate_layers(rows)
    got = _layers_by_key(layers.cost_layers(legs, partitions=60))
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["received_qty"] == w["received_qty"], k
        assert g["remaining_qty"] == w["remaining_qty"], k
        assert g["consumed_at"] == w["consumed_at"], k


def test_layers_do_not_depend_on_chunking(spark):
    legs = ledger_jobs.ledger_legs(spark, data_dir())
    a = layers.cost_layers(legs, chunk_seconds=3600, partitions=90)
    b = layers.cost_layers(legs, chunk_seconds=86400 * 30, partitions=1)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_costing_scenario(spark):
    # Receipts of 100 at 5 and 50 at 6, an issue of 60, then a transfer of 20 to warehouse 2.
    mv = _movements(spark, [("IN", None, 1, "100", "5"), ("IN", None, 1, "50", "6"), ("OUT", 1, None, "60", None),
                            ("TRANSFER", 1, 2, "20", None)])
    legs = ledger.movement_legs(mv)
    balances = ledger.balances_create(legs)
    lay = layers.cost_layers(legs)
    values = {(r["warehouse_id"]): (r["total_qty"], r["total_value"])
              for r in valuation.valuation_from_ledger(balances, lay).collect()}
    assert values[1] == (Decimal("70"), Decimal("400"))
    assert values[2] == (Decimal("20"), Decimal("0"))


STOCK_DDL = "stock_id bigint, product_id bigint, warehouse_id bigint, quantity decimal(18,4)"
BATCH_DDL = ("batch_id bigint, product_id bigint, warehouse_id bigint, received_qty decimal(18,4), "
             "remaining_qty decimal(18,4), unit_cost decimal(18,4), received_at timestamp")


@pytest.mark.parametrize("qty,fifo,lifo", [("70", "350", "400"), ("200", "800", "800"), ("0", "0", "0"),
                                           ("-5", "0", "0")])
def test_fifo_lifo_edge_cases(spark, qty, fifo, lifo):
    stock = spark.createDataFrame([(1, 1, 1, Decimal(qty))], STOCK_DDL)
    batches = spark.createDataFrame([(1, 1, 1, Decimal(100), Decimal(100), Decimal(5), T0),
                                     (2, 1, 1, Decimal(50), Decimal(50), Decimal(6), T0 + timedelta(days=1))],
                                    BATCH_DDL)
    assert valuation.valuation_fifo(stock, batches).first()["total_value"] == Decimal(fifo)
    assert valuation.valuation_lifo(stock, batches).first()["total_value"] == Decimal(lifo)
    assert valuation.valuation_avg(stock, batches).first()["total_value"] == Decimal(800)


def test_weighted_average_and_method_names(spark):
    stock = spark.createDataFrame([(1, 1, 1, Decimal(70))], STOCK_DDL)
    batches = spark.createDataFrame([(1, 1, 1, Decimal(100), Decimal(100), Decimal(5), T0),
                                     (2, 1, 1, Decimal(50), Decimal(50), Decimal(6), T0)], BATCH_DDL)
    value = valuation.valuation_weighted_avg(stock, batches).first()["total_value"]
    assert value == pytest.approx(70 * 800 / 150)
    for bad in ("fifo", "Average", "FIFO "):
        with pytest.raises(ValueError):
            valuation.stock_value(stock, batches, bad)


def test_skip_and_create_balances(spark):
    # OUT 5 then IN 10 on one key; IN 10 then OUT 15 on another; a transfer out of a key with no row.
    rows = [("OUT", 1, None, "5", None), ("IN", None, 1, "10", None),
            ("IN", None, 2, "10", None), ("OUT", 2, None, "15", None),
            ("TRANSFER", 3, 4, "5", None)]
    legs = ledger.movement_legs(_movements(spark, rows))
    skip = {r["warehouse_id"]: r["quantity"] for r in ledger.balances_skip(legs).collect()}
    create = {r["warehouse_id"]: r["quantity"] for r in ledger.balances_create(legs).collect()}
    assert skip == {1: Decimal(10), 2: Decimal(-5), 4: Decimal(5)}
    assert create == {1: Decimal(5), 2: Decimal(-5), 3: Decimal(-5), 4: Decimal(5)}


def test_adjustment_with_both_ends_credits_only(spark):
    legs = ledger.movement_legs(_movements(spark, [("ADJUSTMENT", 1, 2, "3", None)])).collect()
    assert [(r["leg_no"], r["warehouse_id"], r["delta"]) for r in legs] == [(2, 2, Decimal(3))]


def test_hot_key_is_spread_and_exact(spark):
    """One (product, warehouse) key holds a third of all legs; results still match the loop."""
    import random
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        product, wh = (1, 1) if hot else (2 + rng.randrange(50), 1 + rng.randrange(5))
        t = rng.choice(["IN", "OUT", "OUT", "TRANSFER"])
        q = Decimal(rng.randrange(1, 40)) / (4 if rng.random() < 0.1 else 1)
        frm = wh if t in ("OUT", "TRANSFER") else None
        to = (wh if t == "IN" else 1 + rng.randrange(5)) if t in ("IN", "TRANSFER") else None
        rows.append((i + 1, product, t, frm, to, q, Decimal(rng.randrange(1, 9)), T0 + timedelta(minutes=7 * i)))
    mv = spark.createDataFrame(rows, MOVEMENT_DDL)
    legs = ledger.movement_legs(mv)
    want = simulate_layers([r.asDict() for r in legs.collect()])
    got = _layers_by_key(layers.cost_layers(legs, partitions=40))
    assert {k: (g["remaining_qty"], g["consumed_at"]) for k, g in got.items()} == \
        {k: (w["remaining_qty"], w["consumed_at"]) for k, w in want.items()}
    # The scans partition by (key, hour): no single partition holds more than a sliver of the hot key.
    sizes = ledger.with_chunk(legs).groupBy("product_id", "warehouse_id", "_chunk").count()
    hot_legs = legs.filter((F.col("product_id") == 1) & (F.col("warehouse_id") == 1)).count()
    assert sizes.agg(F.max("count")).first()[0] <= hot_legs / 100


def test_upsert_counts_debits_on_stored_keys_only(spark):
    # Warehouse 1 has a stored row; warehouse 2 does not. Each key gets OUT 5 then IN 10.
    rows = [("OUT", 1, None, "5", None), ("IN", None, 1, "10", None),
            ("OUT", 2, None, "5", None), ("IN", None, 2, "10", None)]
    legs = ledger.movement_legs(_movements(spark, rows))
    snapshot = spark.createDataFrame(
        [(1, 1, Decimal(3), Decimal(1), Decimal(2), Decimal(4), None)],
        "product_id bigint, warehouse_id bigint, quantity decimal(18,4), reserved_quantity decimal(18,4), "
        "reorder_point decimal(18,4), safety_stock decimal(18,4), last_movement_at timestamp")
    got = {r["warehouse_id"]: r for r in ledger.apply_movements(snapshot, legs).collect()}
    assert got[1]["quantity"] == Decimal(8) and got[1]["reserved_quantity"] == Decimal(1)
    assert got[2]["quantity"] == Decimal(10) and got[2]["reorder_point"] == Decimal(0)
    assert got[1]["last_movement_at"] == (T0 + timedelta(hours=1)).replace(tzinfo=None)


def test_values_are_exact_to_eight_places(spark):
    batches = spark.createDataFrame([(1, 1, 1, Decimal("1.0001"), Decimal("1.0001"), Decimal("1.0003"), T0),
                                     (2, 1, 1, Decimal(50), Decimal(50), Decimal(1), T0 + timedelta(days=1)),
                                     (3, 1, 1, Decimal("1.0001"), Decimal("1.0001"), Decimal("1.0003"), T0 + timedelta(days=2))],
                                    BATCH_DDL)
    stock = spark.createDataFrame([(1, 1, 1, Decimal(3))], STOCK_DDL)
    assert valuation.valuation_fifo(stock, batches).first()["total_value"] == Decimal("3.00030003")
    assert valuation.valuation_lifo(stock, batches).first()["total_value"] == Decimal("3.00030003")
    balances = stock.drop("stock_id")
    built = batches.withColumnRenamed("batch_id", "movement_id")
    assert valuation.valuation_from_ledger(balances, built).first()["total_value"] == Decimal("3.00030003")


def test_a_hot_key_is_cut_evenly_along_its_quantities(spark):
    """Half of the layers are used up, and all stock rows lie in a narrow range."""
    layers_ = spark.range(4000).selectExpr(
        "id batch_id", "1L product_id", "1L warehouse_id", "cast(10 as decimal(18,4)) received_qty",
        "cast(if(id % 2 = 0, 0, 10) as decimal(18,4)) remaining_qty", "cast(id % 7 as decimal(18,4)) unit_cost",
        "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, id) received_at")
    stock = spark.range(8000).selectExpr("id stock_id", "1L product_id", "1L warehouse_id",
                                         "cast(100 + (id % 4000) / 100 as decimal(18,4)) quantity")
    asked = stock.selectExpr("product_id", "warehouse_id", "quantity _q").distinct()
    rows = valuation.lookup_rows(asked, layers_, ("FIFO",), "batch_id", partitions=60)
    assert rows.count() < 4100
    assert rows.groupBy("_part").count().agg(F.max("count")).first()[0] <= 200
    got = {r["stock_id"]: r["total_value"] for r in valuation.value_rows_by_layers(
        stock, ["stock_id"], layers_, ("FIFO",), partitions=60).collect()}
    costs = [(i % 7) for i in range(4000) if i % 2]
    for i in range(0, 8000, 37):
        q = Decimal(100) + Decimal(i % 4000) / 100
        want = sum(max(Decimal(0), min(Decimal(10), q - 10 * n)) * c for n, c in enumerate(costs[:20]))
        assert got[i] == want


def test_debits_in_a_long_shortage_are_left_out_of_the_search(spark):
    rows = [("IN", None, 1, "10", "2")] + [("OUT", 1, None, "4", None)] * 3000 + [("IN", None, 1, "6", "3"), ("OUT", 1, None, "6", None)]
    legs = ledger.movement_legs(_movements(spark, rows))
    taking = layers.ledger_positions(legs, 3600).where("delta < 0 and got > 0")
    assert taking.count() == 4
    want = simulate_layers([r.asDict() for r in legs.collect()])
    got = _layers_by_key(layers.cost_layers(legs, partitions=40))
    assert {k: (g["remaining_qty"], g["consumed_at"]) for k, g in got.items()} == \
        {k: (w["remaining_qty"], w["consumed_at"]) for k, w in want.items()}


def simulate_issues(legs):
    """(cost, uncosted, shortage) per debit, taking from a list of open layers."""
    open_, out = {}, {}
    for leg in sorted(legs, key=lambda r: (r["moved_at"], r["movement_id"], r["leg_no"])):
        layers_ = open_.setdefault((leg["product_id"], leg["warehouse_id"]), [])
        if leg["delta"] > 0:
            layers_.append([leg["delta"], leg["unit_cost"]])
            continue
        need, cost, uncosted = -leg["delta"], Decimal(0), Decimal(0)
        while need and layers_:
            took = min(need, layers_[0][0])
            cost, uncosted = cost + took * (layers_[0][1] or 0), uncosted + (took if layers_[0][1] is None else 0)
            layers_[0][0] -= took
            need -= took
            if not layers_[0][0]:
                layers_.pop(0)
        out[leg["movement_id"]] = cost, uncosted, need
    return out


def test_issue_costs_use_up_the_oldest_receipts(spark):
    rows = [("IN", None, 1, "100", "5"), ("IN", None, 1, "50", "6"), ("OUT", 1, None, "120", None), ("OUT", 1, None, "40", None)]
    got = {r["movement_id"]: (r["cost"], r["shortage_qty"]) for r in layers.issue_costs(ledger.movement_legs(_movements(spark, rows))).collect()}
    assert sorted(got.values()) == [(Decimal(180), Decimal(10)), (Decimal(620), Decimal(0))]


@pytest.mark.parametrize("partitions", [None, 50])
def test_issue_costs_match_a_plain_loop(spark, partitions):
    legs = ledger_jobs.ledger_legs(spark, data_dir("sf0.001" if partitions else "sf0.01"))
    want = simulate_issues([r.asDict() for r in legs.collect()])
    rows = layers.issue_costs(legs, partitions=partitions).collect()
    assert len(rows) == len(want)
    assert {r["movement_id"]: (r["cost"], r["uncosted_qty"], r["shortage_qty"]) for r in rows} == want


@pytest.mark.parametrize("rows_per_task", [1, 20])
def test_issue_costs_of_keys_too_large_for_a_task(spark, rows_per_task):
    legs = ledger_jobs.ledger_legs(spark, data_dir("sf0.001"))
    sizes = [r["count"] for r in legs.groupBy("product_id", "warehouse_id").count().collect()]
    assert min(sizes) <= rows_per_task < max(sizes)
    want = simulate_issues([r.asDict() for r in legs.collect()])
    rows = layers.issue_costs(legs, partitions=50, rows_per_task=rows_per_task).collect()
    assert len(rows) == len(want)
    assert {r["movement_id"]: (r["cost"], r["uncosted_qty"], r["shortage_qty"]) for r in rows} == want


def test_issue_costs_shuffle_the_legs_once(spark):
    """Keys that fit in one task stay there from the running sums to the costs."""
    legs = ledger_jobs.ledger_legs(spark, data_dir("sf0.001"))
    plan = layers.issue_costs(legs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_one_huge_quantity_fills_no_range(spark):
    """A receipt, or a stock row, a million times the usual; ranges aim at 100 rows."""
    size = "cast(if(id = 1500, 5000000, 5) as decimal(18,4))"
    legs = spark.range(4000).selectExpr(
        "id movement_id", "if(id % 2 = 0, 2, 1) leg_no", "1L product_id", "1L warehouse_id", f"cast(if(id % 2 = 0, {size}, -3) as decimal(18,4)) delta",
        "cast(2 as decimal(18,4)) unit_cost", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, cast(id as int)) moved_at", "'IN' movement_type")
    merged = layers.merged_positions(layers.ledger_positions(legs, 3600))
    ranged = scans.by_range(merged, ["product_id", "warehouse_id", "_v", "_kind"], 40)
    assert ranged.groupBy("_part").count().agg(F.max("count")).first()[0] <= 300
    stock = spark.range(2000).selectExpr("1L product_id", "1L warehouse_id", "cast(if(id = 7, 5000000, id + 1) as decimal(18,4)) _q")
    batches = legs.where("delta > 0").selectExpr("movement_id batch_id", "product_id", "warehouse_id", "delta remaining_qty", "unit_cost", "moved_at received_at")
    rows = valuation.lookup_rows(stock, batches, ("FIFO", "LIFO"), "batch_id", partitions=80)
    assert rows.groupBy("method", "_part").count().agg(F.max("count")).first()[0] <= 300
