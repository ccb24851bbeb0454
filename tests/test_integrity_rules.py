"""One known violation of every rule of the relational schema, written out by hand."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import financial, integrity, warehouse
from ledgerlake.schemas import schema_of

# Made-up rows that break no rule.
GOOD = {
    "warehouses": dict(warehouse_id=1, code="A", name="North", is_active=True),
    "categories": dict(category_id=1, name="Tools"),
    "suppliers": dict(supplier_id=1, code="S", name="Maker"),
    "products": dict(product_id=1, sku="P", name="Saw", category_id=1, supplier_id=1, purchase_price=0, retail_price=0),
    "stock_levels": dict(stock_id=1, product_id=1, warehouse_id=1, quantity=-1, reserved_quantity=0),
    "stock_movements": dict(movement_id=1, product_id=1, movement_type="IN", to_warehouse_id=1, quantity=1),
    "purchase_orders": dict(purchase_order_id=1, po_number="B", supplier_id=1, warehouse_id=1, status="DRAFT", order_date=datetime(2025, 1, 1)),
    "purchase_order_lines": dict(pod_id=1, purchase_order_id=1, product_id=1, quantity=1, unit_price=0),
    "sales_orders": dict(sales_order_id=1, so_number="C", warehouse_id=1, status="CONFIRMED", order_date=datetime(2025, 1, 1)),
    "sales_order_lines": dict(sod_id=1, sales_order_id=1, product_id=1, quantity=1),
}
REQUIRED = """
warehouses code, warehouses name, warehouses is_active, categories name, suppliers name, products sku, products name,
stock_levels product_id, stock_levels warehouse_id, stock_levels quantity, stock_levels reserved_quantity,
stock_movements product_id, stock_movements quantity, stock_movements movement_type,
purchase_orders po_number, purchase_orders status, purchase_orders order_date,
purchase_order_lines purchase_order_id, purchase_order_lines product_id, purchase_order_lines quantity,
sales_orders so_number, sales_orders status, sales_orders order_date,
sales_order_lines sales_order_id, sales_order_lines product_id, sales_order_lines quantity
"""
LONGEST = """
warehouses code 50, warehouses name 255, categories name 200, suppliers code 50, suppliers name 255, suppliers contact_name 255,
suppliers contact_phone 50, suppliers contact_email 255, products sku 100, products name 500, products unit 50,
stock_movements movement_reference 100, stock_movements related_table 50, stock_movements created_by 255,
purchase_orders po_number 100, purchase_orders created_by 255, sales_orders so_number 100, sales_orders customer_name 255, sales_orders created_by 255
"""
CHECKED = [
    ("products", "purchase_price", -1, "purchase_price >= 0"), ("products", "retail_price", -1, "retail_price >= 0"),
    ("stock_movements", "quantity", 0, "quantity > 0"), ("stock_movements", "movement_type", "in", "movement_type domain"),
    ("purchase_orders", "status", "CLOSED", "status domain"), ("sales_orders", "status", "PENDING", "status domain"),
    ("purchase_order_lines", "quantity", 0, "quantity > 0"), ("purchase_order_lines", "unit_price", -1, "unit_price >= 0"),
    ("sales_order_lines", "quantity", -1, "quantity > 0"), ("sales_order_lines", "unit_price", -1, "unit_price >= 0"),
]
REFERENCES = """
categories parent_category_id, products category_id, products supplier_id, purchase_orders supplier_id, stock_levels product_id,
stock_movements product_id, purchase_order_lines product_id, sales_order_lines product_id, stock_levels warehouse_id,
stock_movements from_warehouse_id, stock_movements to_warehouse_id, purchase_orders warehouse_id, sales_orders warehouse_id,
purchase_order_lines purchase_order_id, sales_order_lines sales_order_id
"""
KEYS = ["warehouses code", "suppliers code", "products sku", "purchase_orders po_number", "sales_orders so_number"]


def test_every_rule_finds_its_violation_and_nothing_else(spark):
    rows, want, number = {t: [dict(r)] for t, r in GOOD.items()}, set(), 100
    unique = {k.split()[0]: k.split()[1] for k in KEYS}

    def bad(kind, table, column, value, rule):
        nonlocal number
        number += 1
        row = {**GOOD[table], next(iter(GOOD[table])): number}
        if table in unique:
            row[unique[table]] = f"K{number}"
        if table == "stock_levels":  # a pair of its own
            row["product_id"], row["warehouse_id"] = 1, 1000 + number
            rows["warehouses"].append({**GOOD["warehouses"], "warehouse_id": 1000 + number, "code": f"W{number}"})
        row[column] = value
        rows[table].append(row)
        want.add((kind, table, rule, str(number)))

    split = lambda text: [x.split() for x in text.replace("\n", " ").split(",")]
    for table, column in split(REQUIRED):
        bad("required", table, column, None, f"not_null:{column}")
    for table, column, most in split(LONGEST):
        bad("required", table, column, "x" * (int(most) + 1), f"length:{column}")
        own = {unique[table]: f"L{number}"} if table in unique else {}
        rows[table].append({**rows[table][-1], next(iter(GOOD[table])): number + 5000, **own, column: "y" * int(most)})  # just fits
    for table, column, value, rule in CHECKED:
        bad("constraint", table, column, value, rule)
    for table, column in split(REFERENCES):
        bad("foreign_key", table, column, 77, column)
    for table, column in (k.split() for k in KEYS):
        rows[table].append({**GOOD[table], next(iter(GOOD[table])): 9000})
        want.add(("unique", table, column, str(GOOD[table][column])))
    rows["stock_levels"].append({**GOOD["stock_levels"], "stock_id": 9000})
    want.add(("unique", "stock_levels", "product_id,warehouse_id", "1|1"))
    rows["categories"].append(dict(GOOD["categories"]))
    want.add(("unique", "categories", "category_id", "1"))

    def frame(table):
        fields = schema_of(table).fields
        number_of = lambda f, v: Decimal(v) if v is not None and f.dataType.typeName() == "decimal" else v
        return spark.createDataFrame([tuple(number_of(f, r.get(f.name)) for f in fields) for r in rows[table]], schema_of(table))

    got = {tuple(r) for r in integrity.integrity_audit({t: frame(t) for t in rows}).collect()}
    assert got - want == set() and want - got == set()


def test_inventory_without_sites_is_one_row(spark):
    inventory = spark.createDataFrame([(1, 20.0), (2, 30.0)], "product_id bigint, quantity double")
    moves = spark.createDataFrame([(1, 2, 5.0)], "from_warehouse_id bigint, to_warehouse_id bigint, quantity double")
    rows = warehouse.warehouse_summary(inventory, moves, 100).collect()
    assert [tuple(r) for r in rows] == [("ALL", 50.0, 100, 0.5, None, None, None)]


def test_class_shares_reach_the_financial_summary(spark, monkeypatch):
    from dataclasses import replace
    from ledgerlake.plans import kpis
    from ledgerlake.plans.settings import DEFAULT
    rows = spark.createDataFrame([(i, i, 1, 1.0, 1.0, datetime(2025, 1, 1, tzinfo=timezone.utc)) for i in range(4)], schema_of("site_inventory"))
    monkeypatch.setattr(kpis, "kpi_inventory", lambda *_: rows)
    got = kpis.financial_summary_frame(spark, "", replace(DEFAULT, class_a_share=0.3, class_b_share=0.6))
    assert sorted(r["class"] for r in got.collect()) == ["A", "B", "C", "C"]
