"""Distributed generation of stand-in inventory data.

Every random draw is a hash of (seed, row id, field name), so the same seed
gives the same rows however the work is partitioned, and no generator state
lives on the driver. Weighted draws use the cumulative weights of the items
(a two-level distributed running sum) and a bucketed range join: the weight
axis is cut into buckets, each item is listed under the buckets its
interval spans, and each draw joins only its own bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.scans import by_range, global_running_sum, next_payload

TWO_POW_53 = float(2 ** 53)

# Movement type mix: (type, probability), in the order their ranges are laid out.
MOVEMENT_TYPE_MIX = [("IN", 0.40), ("OUT", 0.45), ("TRANSFER", 0.05), ("ADJUSTMENT", 0.05), ("RETURN", 0.05)]
POISSON_MEAN = 5.0
BULK_OUT_SHARE = 0.02
BULK_FACTOR_RANGE = (5, 20)
SEASONAL_SHARE = 0.25
HEAVY_PRODUCT_SHARE = 0.2
HEAVY_PRODUCT_WEIGHT = 5
PRICE_FACTOR_RANGE = (0.9, 1.2)

# Parts of invented customer names: "<first> <second> <suffix>".
NAME_FIRST = ["Alder", "Birch", "Cedar", "Dune", "Ember", "Fjord", "Granite", "Harbor", "Iris", "Juniper",
              "Kestrel", "Linden", "Maple", "Nimbus", "Onyx", "Pioneer", "Quarry", "Raven", "Summit", "Tundra"]
NAME_SECOND = ["Bay", "Bridge", "Crest", "Field", "Gate", "Hill", "Lake", "Mill", "Point", "Ridge",
               "Rock", "Stone", "Vale", "Wood", "Works"]
NAME_SUFFIX = ["Trading", "Supply", "Logistics", "Retail", "Group", "Partners", "Outfitters", "Industries"]


def uniform(seed: int, row_id: Column | str, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, row id, field)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(seed), rid, F.lit(field))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(TWO_POW_53)


def uniform_int(seed: int, row_id, field: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, row_id, field) * F.lit(high - low + 1))).cast("bigint")


def poisson(u: Column, mean: float = POISSON_MEAN, tail: float = 1e-15) -> Column:
    """Inverse-CDF Poisson draw from a uniform ``u`` (cumulative probabilities from the pmf)."""
    cdf, k, p = [], 0, math.exp(-mean)
    total = 0.0
    while True:
        total += p
        cdf.append(total)
        if 1.0 - total < tail or k > 100:
            break
        k += 1
        p *= mean / k
    expr = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr.cast("bigint")


def ranked(table: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """``table``'s ids with positions 1..m in id order, and m."""
    ids = table.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    pos = global_running_sum(ids, [(id_col, True)], {"_pos": F.lit(1).cast("bigint")})
    return pos, ids.count()


def uniform_pick(draws: DataFrame, table: DataFrame, id_col: str, u: Column, out: str) -> DataFrame:
    """Attach ``out``: an id of ``table`` chosen uniformly by ``u`` (an equi-join on position)."""
    pos, m = ranked(table, id_col)
    picked = draws.withColumn("_pos", (F.floor(u * F.lit(m)) + 1).cast("bigint"))
    return picked.join(pos.withColumnRenamed(id_col, out), "_pos", "left").drop("_pos")


def weighted_draw(draws: DataFrame, items: DataFrame, item_col: str, weight_col: str, u: Column,
                  out: str) -> DataFrame:
    """Attach ``out``: an item drawn with probability weight / total weight by the uniform ``u``.

    Items with weight 0 are never drawn.
    """
    pos = items.filter(F.col(weight_col) > 0).select(item_col, F.col(weight_col).cast("double").alias("_w"))
    cum = global_running_sum(pos, [(item_col, True)], {"_hi": F.col("_w")})
    # The total weight and the bucket width (mean weight per item) form one global
    # aggregate row, attached to both sides by broadcasting that single row.
    stats = F.broadcast(pos.agg(F.coalesce(F.sum("_w"), F.lit(0.0)).alias("_total"),
                                F.coalesce(F.sum("_w") / F.count(F.lit(1)), F.lit(1.0)).alias("_width")))
    total, width = F.col("_total"), F.col("_width")
    spans = (cum.crossJoin(stats)
             .select(item_col, (F.col("_hi") - F.col("_w")).alias("_lo"), "_hi",
                     F.explode(F.sequence(F.floor((F.col("_hi") - F.col("_w")) / width).cast("bigint"),
                                          F.floor(F.col("_hi") / width).cast("bigint"))).alias("_b")))
    targets = (draws.crossJoin(stats).withColumn("_target", u * total)
               .withColumn("_b", F.floor(F.col("_target") / width).cast("bigint")).drop("_total", "_width"))
    return (targets.join(spans, "_b")
            .filter((F.col("_target") >= F.col("_lo")) & (F.col("_target") < F.col("_hi")))
            .withColumnRenamed(item_col, out).drop("_b", "_lo", "_hi", "_target"))


def weighted_sample(spark: SparkSession, items: DataFrame, item_col: str, weight_col: str, n: int,
                    seed: int) -> DataFrame:
    """``n`` draws with replacement, each item with probability weight / total weight."""
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    return (weighted_draw(draws, items, item_col, weight_col, uniform(seed, "draw", "item"), item_col)
            .select("draw", item_col))


def product_weights(products: DataFrame, seed: int) -> DataFrame:
    """Weight 5 for a random fifth of the products, else 1.

    The fifth is exact: products are ranked by a seeded hash (a distributed
    running count) and the first ``floor(n / 5)`` are heavy.
    """
    ids = products.select("product_id").filter(F.col("product_id").isNotNull())
    n = ids.count()
    keyed = ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col("product_id"), F.lit("heavy")))
    ranked_ids = global_running_sum(keyed, [("_h", True), ("product_id", True)], {"_rank": F.lit(1).cast("bigint")})
    heavy = F.col("_rank") <= F.lit(int(n * HEAVY_PRODUCT_SHARE))
    return ranked_ids.select("product_id", F.when(heavy, HEAVY_PRODUCT_WEIGHT).otherwise(1).alias("weight"))


def _type_from(u: Column) -> Column:
    expr, acc = None, 0.0
    for name, p in MOVEMENT_TYPE_MIX:
        acc += p
        expr = F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name))
    return expr.otherwise(F.lit(MOVEMENT_TYPE_MIX[-1][0]))


def gen_movements(spark: SparkSession, products: DataFrame, categories: DataFrame, warehouses: DataFrame,
                  n: int, seed: int, years: tuple[int, int] = (2024, 2025)) -> DataFrame:
    """Single-warehouse stand-in movements with skewed products, seasonality and a type mix."""
    draws = spark.range(1, n + 1).withColumnRenamed("id", "movement_id")
    with_product = weighted_draw(draws, product_weights(products, seed), "product_id", "weight",
                                 uniform(seed, "movement_id", "product"), "product_id")
    peaks = (products.select("product_id", "category_id")
             .join(categories.select("category_id", "season_peak_month"), "category_id", "left")
             .select("product_id", "season_peak_month"))
    rows = uniform_pick(with_product.join(peaks, "product_id", "left"), warehouses, "warehouse_id",
                        uniform(seed, "movement_id", "warehouse"), "warehouse_id")
    mid = F.col("movement_id")
    seasonal = (uniform(seed, mid, "season") < F.lit(SEASONAL_SHARE)) & F.col("season_peak_month").isNotNull()
    month = F.when(seasonal, F.col("season_peak_month")).otherwise(uniform_int(seed, mid, "month", 1, 12))
    year = uniform_int(seed, mid, "year", years[0], years[1])
    day = uniform_int(seed, mid, "day", 1, 28)
    mtype = _type_from(uniform(seed, mid, "type"))
    k = poisson(uniform(seed, mid, "qty"))
    bulk = (mtype == "OUT") & (uniform(seed, mid, "bulk") < F.lit(BULK_OUT_SHARE))
    factor = uniform_int(seed, mid, "bulk_factor", *BULK_FACTOR_RANGE)
    base = F.when(mtype == "IN", F.floor(F.lit(1.5) * k + 1)).otherwise(k + 1).cast("bigint")
    quantity = F.when(bulk, base * factor).otherwise(base)
    reference = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), mid, F.lit("ref")).bitwiseAND(F.lit(0xFFFFFFFF)))),
                       8, "0")
    return rows.select("movement_id", F.make_date(year, month, day).alias("movement_date"), "warehouse_id",
                       "product_id", mtype.alias("movement_type"), quantity.alias("quantity"),
                       reference.alias("reference"))


def inject_defects(movements: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Plant defects into ``floor(fraction * n)`` rows chosen uniformly without replacement.

    In the random order of the chosen rows, the j-th (from 0) gets defect
    ``j mod 4``: 0 null quantity; 1 negative quantity (-1 when null); 2 the
    reference cut to 4 characters; 3 the reference of the previous row in
    ``movement_id`` order (the first row keeps its own). Rows are chosen and look
    up the previous reference by ids and references alone, in parts of about equally many
    rows; whole rows only meet their defects. Each ``movement_id`` stands for one row.
    """
    backwards = movements.select("movement_id", (-F.col("movement_id")).alias("_place"), F.struct("movement_reference").alias("_row"))
    ordered = by_range(backwards, ["_place"])
    m = int(math.floor(fraction * ordered.count()))
    hashed = ordered.where("movement_id is not null").select(
        "movement_id", F.xxhash64(F.lit(seed), F.col("movement_id"), F.lit("defect")).alias("_h"))
    chosen = global_running_sum(hashed, [("_h", True), ("movement_id", True)], {"_rank": F.lit(1).cast("bigint")}).where(
        F.col("_rank") <= m).select("movement_id", ((F.col("_rank") - 1) % 4).alias("_kind"))
    previous = next_payload(ordered, [], "_part", ["_place"], "_row", "_previous").select("movement_id", "_previous")
    joined = movements.join(chosen.join(previous, "movement_id"), "movement_id", "left")
    kind = F.col("_kind")
    qty = F.col("quantity")
    out = joined.withColumns({
        "quantity": F.when(kind == 0, F.lit(None).cast("decimal(18,4)"))
                     .when(kind == 1, F.coalesce(-F.abs(qty), F.lit(-1).cast("decimal(18,4)")))
                     .otherwise(qty),
        "movement_reference": F.when(kind == 2, F.substring("movement_reference", 1, 4))
                               .when((kind == 3) & F.col("_previous").isNotNull(), F.col("_previous.movement_reference"))
                               .otherwise(F.col("movement_reference")),
    })
    return out.select(*movements.columns)


def _orders(spark: SparkSession, n: int, seed: int, id_col: str, date_col: str, warehouses: DataFrame,
            start: str = "2024-01-01", days: int = 731) -> DataFrame:
    headers = spark.range(1, n + 1).withColumnRenamed("id", id_col)
    oid = F.col(id_col)
    headers = headers.select(
        id_col,
        F.date_add(F.lit(start).cast("date"), uniform_int(seed, oid, "date", 0, days - 1).cast("int")).alias(date_col),
        uniform_int(seed, oid, "lines", 1, 5).cast("int").alias("total_lines"))
    return uniform_pick(headers, warehouses, "warehouse_id", uniform(seed, oid, "warehouse"), "warehouse_id")


def _lines(headers: DataFrame, id_col: str, detail_col: str) -> DataFrame:
    """One row per order line, numbered consecutively in header order."""
    numbered = global_running_sum(headers, [(id_col, True)], {"_upto": F.col("total_lines").cast("bigint")})
    return (numbered.withColumn("_line", F.explode(F.sequence(F.lit(1), F.col("total_lines"))))
            .withColumn(detail_col, F.col("_upto") - F.col("total_lines") + F.col("_line"))
            .drop("_upto", "_line"))


def _price(list_price: Column, u: Column) -> Column:
    lo, hi = PRICE_FACTOR_RANGE
    return F.floor(list_price * (F.lit(lo) + u * F.lit(hi - lo))).cast("bigint")


def gen_purchase_orders(spark: SparkSession, products: DataFrame, suppliers: DataFrame, warehouses: DataFrame,
                        n: int, seed: int) -> DataFrame:
    """Purchase order lines with their headers: 1-5 weighted-product lines per order."""
    headers = _orders(spark, n, seed, "po_id", "po_date", warehouses)
    headers = uniform_pick(headers, suppliers, "supplier_id", uniform(seed, "po_id", "supplier"), "supplier_id")
    lines = _lines(headers, "po_id", "po_detail_id")
    lines = weighted_draw(lines, product_weights(products, seed), "product_id", "weight",
                          uniform(seed, "po_detail_id", "product"), "product_id")
    priced = lines.join(products.select("product_id", "purchase_price"), "product_id", "left")
    did = F.col("po_detail_id")
    return priced.select("po_id", "po_date", "supplier_id", "warehouse_id", "total_lines", "po_detail_id",
                         "product_id", uniform_int(seed, did, "quantity", 1, 100).cast("int").alias("quantity"),
                         _price(F.col("purchase_price"), uniform(seed, did, "price")).alias("unit_price"))


def customer_name(seed: int, row_id: Column) -> Column:
    """An invented firm name built from three word lists."""
    def pick(words, field):
        idx = F.floor(uniform(seed, row_id, field) * F.lit(len(words))).cast("int") + 1
        return F.element_at(F.array(*[F.lit(w) for w in words]), idx)
    return F.concat_ws(" ", pick(NAME_FIRST, "name1"), pick(NAME_SECOND, "name2"), pick(NAME_SUFFIX, "name3"))


def gen_sales_orders(spark: SparkSession, products: DataFrame, warehouses: DataFrame, n: int,
                     seed: int) -> DataFrame:
    """Sales order lines with their headers: a customer and 1-5 weighted-product lines per order."""
    headers = _orders(spark, n, seed, "so_id", "so_date", warehouses)
    headers = headers.withColumn("customer", customer_name(seed, F.col("so_id")))
    lines = _lines(headers, "so_id", "so_detail_id")
    lines = weighted_draw(lines, product_weights(products, seed), "product_id", "weight",
                          uniform(seed, "so_detail_id", "product"), "product_id")
    priced = lines.join(products.select("product_id", "retail_price"), "product_id", "left")
    did = F.col("so_detail_id")
    return priced.select("so_id", "so_date", "warehouse_id", "customer", "total_lines", "so_detail_id",
                         "product_id", uniform_int(seed, did, "quantity", 1, 20).cast("int").alias("quantity"),
                         _price(F.col("retail_price"), uniform(seed, did, "price")).alias("unit_price"))


# Dimension and product generation settings.
PRICE_LOGNORMAL = (10.0, 0.8)
PRICE_RANGE = (50_000, 5_000_000)
REORDER_POINTS = [0, 5, 10, 20, 50]
MAX_STOCK_PER_RECORD = 500


def normal(seed: int, row_id, field: str) -> Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1 = F.greatest(uniform(seed, row_id, field + ":1"), F.lit(1e-300))
    u2 = uniform(seed, row_id, field + ":2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def gen_dimensions(spark: SparkSession, warehouses: int, categories: int, suppliers: int,
                   seed: int) -> dict[str, DataFrame]:
    """Warehouses (``WH01``...), categories with a peak month 1-12, and suppliers with a contact."""
    wh = spark.range(1, warehouses + 1).select(
        F.col("id").alias("warehouse_id"), F.format_string("WH%02d", F.col("id")).alias("warehouse_code"),
        F.format_string("Warehouse %d", F.col("id")).alias("name"))
    cat = spark.range(1, categories + 1).select(
        F.col("id").alias("category_id"), F.format_string("Category %d", F.col("id")).alias("category_name"),
        uniform_int(seed, F.col("id"), "peak_month", 1, 12).cast("int").alias("season_peak_month"))
    sup = spark.range(1, suppliers + 1).select(
        F.col("id").alias("supplier_id"), customer_name(seed, F.col("id")).alias("supplier_name"),
        F.format_string("+1-555-%04d", uniform_int(seed, F.col("id"), "phone", 0, 9999)).alias("contact"))
    return {"warehouses": wh, "categories": cat, "suppliers": sup}


def gen_products(spark: SparkSession, categories: DataFrame, suppliers: DataFrame, n: int, seed: int,
                 price_range: tuple[int, int] = PRICE_RANGE) -> DataFrame:
    """Products with a uniform category and supplier, a clamped lognormal price and a movement weight."""
    base = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    pid = F.col("product_id")
    rows = uniform_pick(base, categories, "category_id", uniform(seed, pid, "category"), "category_id")
    rows = uniform_pick(rows, suppliers, "supplier_id", uniform(seed, pid, "supplier"), "supplier_id")
    mean, sigma = PRICE_LOGNORMAL
    raw = F.round(F.exp(F.lit(mean) + F.lit(sigma) * normal(seed, pid, "price"))).cast("bigint")
    price = F.least(F.greatest(raw, F.lit(price_range[0])), F.lit(price_range[1]))
    weights = product_weights(base, seed).withColumnRenamed("weight", "movement_weight")
    return (rows.join(weights, "product_id")
            .select("product_id", F.format_string("SKU-%06d", pid).alias("sku"),
                    F.format_string("Product %d", pid).alias("product_name"), "category_id", "supplier_id",
                    price.alias("price"), F.col("movement_weight").cast("double").alias("movement_weight")))


def gen_stock(spark: SparkSession, products: DataFrame, warehouses: DataFrame, n: int, seed: int,
              start: str = "2024-01-01", days: int = 731) -> DataFrame:
    """Stock records: uniform product, warehouse and date; quantity 0-500; a reorder point from a fixed set."""
    base = spark.range(1, n + 1).withColumnRenamed("id", "stock_id")
    sid = F.col("stock_id")
    rows = uniform_pick(base, warehouses, "warehouse_id", uniform(seed, sid, "warehouse"), "warehouse_id")
    rows = uniform_pick(rows, products, "product_id", uniform(seed, sid, "product"), "product_id")
    points = F.array(*[F.lit(p) for p in REORDER_POINTS])
    point = F.element_at(points, uniform_int(seed, sid, "reorder", 1, len(REORDER_POINTS)).cast("int"))
    return rows.select(
        "stock_id", "warehouse_id", "product_id",
        uniform_int(seed, sid, "quantity", 0, MAX_STOCK_PER_RECORD).cast("int").alias("quantity"),
        point.alias("reorder_point"),
        F.date_add(F.lit(start).cast("date"), uniform_int(seed, sid, "date", 0, days - 1).cast("int"))
        .alias("last_updated"))
