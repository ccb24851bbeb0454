"""Generated data: distributions within tolerance and independence from partitioning."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.plans import generation
from ledgerlake.sources.tables import read_table


def _same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_weighted_sample_follows_movement_counts(spark):
    n = 20_000
    draws = generation.weighted_sample(spark, data_dir(), n=n)
    assert draws.count() == n and draws.select("draw").distinct().count() == n
    weights = {r["product_id"]: r["w"] for r in read_table(spark, data_dir(), "stock_movements")
               .filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("w")).collect()}
    known = {r["product_id"] for r in read_table(spark, data_dir(), "products").collect()}
    weights = {k: v for k, v in weights.items() if k in known}
    total = sum(weights.values())
    counts = {r["product_id"]: r["c"] for r in draws.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    assert set(counts) <= set(weights)
    for pid, w in weights.items():
        p = w / total
        assert abs(counts.get(pid, 0) - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1, pid


def test_weighted_sample_does_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    a = generation.weighted_sample(spark, data_dir(), n=5_000)
    rows_a = a.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rows_b = generation.weighted_sample(spark, data_dir(), n=5_000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(rows_a) == sorted(rows_b)


def test_generated_movements_mix(spark):
    n = 100_000
    mv = generation.gen_movements(spark, data_dir(), n=n)
    assert mv.count() == n
    shares = {r["movement_type"]: r["c"] / n for r in mv.groupBy("movement_type").agg(F.count("*").alias("c")).collect()}
    for t, p in {"IN": 0.40, "OUT": 0.45, "TRANSFER": 0.05, "ADJUSTMENT": 0.05, "RETURN": 0.05}.items():
        assert abs(shares[t] - p) <= 0.005, t
    outs = mv.filter(F.col("movement_type") == "OUT")
    assert outs.filter(F.col("quantity") > 40).count() / outs.count() <= 0.02 + 0.004
    assert mv.filter(F.dayofmonth("movement_date") > 28).isEmpty()
    assert mv.filter(~F.col("reference").rlike("^[0-9a-f]{8}$")).isEmpty()


def test_inject_defects_counts(spark):
    src = generation.inject_defects(spark, data_dir(), fraction=0.0)
    out = generation.inject_defects(spark, data_dir())
    n = src.count()
    m = math.floor(0.05 * n)
    joined = out.alias("o").join(src.alias("s"), "movement_id")
    nulls = joined.filter(F.col("o.quantity").isNull() & F.col("s.quantity").isNotNull()).count()
    cut = joined.filter((F.col("o.movement_reference") == F.substring("s.movement_reference", 1, 4))
                        & (F.length("s.movement_reference") > 4)).count()
    assert out.count() == n
    assert nulls <= math.ceil(m / 4) and cut <= math.ceil(m / 4)
    assert nulls >= math.floor(m / 4) - 1 - src.filter(F.col("quantity").isNull()).count()


def test_defects_equal_a_plain_loop_and_whole_rows_are_not_sorted(spark, monkeypatch):
    from ledgerlake.operators import generate, scans
    sorted_columns, by_range = [], scans.by_range

    def recorded(df, *rest):
        sorted_columns.extend(df.columns)
        return by_range(df, *rest)

    for module in (generate, scans):
        monkeypatch.setattr(module, "by_range", recorded, raising=False)
    rows = [(i, None if i % 7 == 0 else f"REF-{i:06d}", None if i % 5 == 0 else i * (-1) ** i, f"note {i}") for i in range(3, 803)]
    table = spark.createDataFrame(rows, "movement_id long, movement_reference string, quantity int, reason string").withColumn(
        "quantity", F.col("quantity").cast("decimal(18,4)"))
    hashes = {r[0]: r[1] for r in table.select("movement_id", F.xxhash64(F.lit(7), "movement_id", F.lit("defect"))).collect()}
    want, reference = {r[0]: list(r) for r in rows}, {r[0]: r[1] for r in rows}
    for j, i in enumerate(sorted(hashes, key=lambda i: (hashes[i], i))[:400]):
        row = want[i]
        if j % 4 < 2:
            row[2] = None if j % 4 == 0 else -1 if row[2] is None else -abs(row[2])
        else:
            row[1] = (row[1] and row[1][:4]) if j % 4 == 2 else reference.get(i - 1, row[1])
    assert {r[0]: list(r) for r in generate.inject_defects(table, 0.5, 7).collect()} == want
    assert "movement_id" in sorted_columns and "reason" not in sorted_columns


def test_orders_have_one_to_five_lines(spark):
    po = generation.gen_purchase_orders(spark, data_dir(), n=20_000)
    per_order = po.groupBy("po_id").agg(F.count("*").alias("c"), F.first("total_lines").alias("t"))
    assert per_order.filter(F.col("c") != F.col("t")).isEmpty()
    assert abs(per_order.agg(F.avg("c")).first()[0] - 3) <= 0.05
    ids = po.agg(F.min("po_detail_id"), F.max("po_detail_id"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[2]
    so = generation.gen_sales_orders(spark, data_dir(), n=5_000)
    assert so.filter((F.col("quantity") < 1) | (F.col("quantity") > 20)).isEmpty()
    assert so.filter(F.col("customer").isNull() | (F.length("customer") == 0)).isEmpty()


def test_products_and_stock(spark):
    from ledgerlake.operators import generate
    dims = generate.gen_dimensions(spark, 10, 50, 200, 42)
    assert dims["warehouses"].filter(F.col("warehouse_code") == "WH01").count() == 1
    products = generate.gen_products(spark, dims["categories"], dims["suppliers"], 5_000, 42)
    assert products.count() == 5_000
    heavy = products.filter(F.col("movement_weight") == 5.0).count()
    assert heavy == 1_000
    assert products.filter((F.col("price") < 50_000) | (F.col("price") > 5_000_000)).isEmpty()
    clamped = products.filter(F.col("price") == 50_000).count() / 5_000
    assert 0.75 < clamped < 0.95
    stock = generation.gen_stock(spark, data_dir(), n=10_000)
    assert stock.filter((F.col("quantity") < 0) | (F.col("quantity") > 500)).isEmpty()
    assert {r[0] for r in stock.select("reorder_point").distinct().collect()} == {0, 5, 10, 20, 50}
