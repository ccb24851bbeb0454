"""Replenishment planning views: layer aging, per-warehouse turnover and open-order exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import OUTBOUND_TYPES, ts_lit
from ledgerlake.operators.hierarchy import covered_nodes
from ledgerlake.operators.ids import assign_ids
from ledgerlake.operators.ledger import KEY, QTY
from ledgerlake.operators.scans import by_range, keyed_running_sums, next_payload

# Age buckets of remaining cost layers: (label, largest whole-day age in the bucket).
AGE_BUCKETS = [("0-30", 30), ("31-90", 90), ("91-180", 180)]
OLDEST_BUCKET = "over 180"
# Order statuses that still expect goods in (purchases) or out (sales); matched exactly.
OPEN_PURCHASE_STATUSES = ("DRAFT", "PENDING")
OPEN_SALES_STATUSES = ("CONFIRMED",)
# Stock changes that one task scans for stretches without stock.
ROWS_PER_TASK = 500_000


def layer_aging(receipts: DataFrame, as_of) -> DataFrame:
    """Remaining layer quantity and value per product and age bucket at ``as_of``.

    Only layers with a known positive remaining quantity count; a null unit
    cost is worth 0. The age is whole days from ``received_at`` to ``as_of``.
    """
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("received_at")) / F.lit(86_400_000_000))
    bucket = None
    for label, top in AGE_BUCKETS:
        bucket = F.when(age <= top, label) if bucket is None else bucket.when(age <= top, label)
    bucket = bucket.otherwise(OLDEST_BUCKET)
    value = F.col("remaining_qty") * F.coalesce(F.col("unit_cost"), F.lit(0).cast(QTY))
    return (receipts.filter(F.col("remaining_qty").isNotNull() & (F.col("remaining_qty") > 0))
            .groupBy("product_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("layers"),
                 F.sum("remaining_qty").cast("decimal(38,4)").alias("remaining_qty"),
                 F.sum(value).cast("decimal(38,8)").alias("remaining_value")))


def turnover_by_warehouse(legs: DataFrame, days_per_year: float = 365.0) -> DataFrame:
    """Per (product, warehouse): ledger balance, units issued, turnover and days on hand.

    Issued units are the debits of OUT movements; the turnover is issued /
    on-hand when the balance is positive, and days on hand 365 / turnover
    when the turnover is positive. One aggregate over the legs.
    """
    issued = F.when((F.col("movement_type") == "OUT") & (F.col("delta") < 0), -F.col("delta"))
    agg = (legs.groupBy(*KEY)
           .agg(F.sum("delta").cast(QTY).alias("on_hand"),
                F.coalesce(F.sum(issued), F.lit(0)).cast(QTY).alias("issued_qty")))
    ratio = F.when(F.col("on_hand") > 0, F.col("issued_qty").cast("double") / F.col("on_hand").cast("double"))
    return agg.select(*KEY, "on_hand", "issued_qty", ratio.alias("turnover_ratio"),
                      F.when(ratio > 0, F.lit(days_per_year) / ratio).alias("doh"))


def _open_quantities(lines: DataFrame, headers: DataFrame, order_id: str, done_col: str, statuses,
                     out: str) -> DataFrame:
    """Open line quantity (ordered minus done, at least 0) per (product, warehouse) for orders in ``statuses``.

    Lines without a positive quantity are left out.
    """
    open_orders = headers.filter(F.col("status").isin(*statuses)).select(order_id, "warehouse_id")
    return (lines.join(open_orders, order_id)
            .filter(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull() & (F.col("quantity") > 0))
            .groupBy(*KEY)
            .agg(F.sum(F.greatest(F.col("quantity") - F.coalesce(F.col(done_col), F.lit(0).cast(QTY)),
                                  F.lit(0).cast(QTY))).cast(QTY).alias(out)))


def open_order_exposure(balances: DataFrame, po_lines: DataFrame, purchase_orders: DataFrame,
                        so_lines: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Per (product, warehouse): on-hand, open inbound and outbound quantities and the projected stock."""
    inbound = _open_quantities(po_lines, purchase_orders, "purchase_order_id", "received_quantity",
                               OPEN_PURCHASE_STATUSES, "open_inbound")
    outbound = _open_quantities(so_lines, sales_orders, "sales_order_id", "shipped_quantity",
                                OPEN_SALES_STATUSES, "open_outbound")
    zero = F.lit(0).cast(QTY)
    joined = (balances.select(*KEY, F.col("quantity").alias("on_hand"))
              .join(inbound, KEY, "full_outer").join(outbound, KEY, "full_outer"))
    return joined.select(
        *KEY, F.coalesce("on_hand", zero).alias("on_hand"), F.coalesce("open_inbound", zero).alias("open_inbound"),
        F.coalesce("open_outbound", zero).alias("open_outbound"),
        (F.coalesce("on_hand", zero) + F.coalesce("open_inbound", zero) - F.coalesce("open_outbound", zero))
        .cast("decimal(21,4)").alias("projected"))


def demand_baseline(movements: DataFrame, time_col: str = "modified_date") -> DataFrame:
    """Mean daily demand per product, month and weekday (1 is Monday) over the whole history.

    Demand is the quantity of outbound movements. The history runs from the first to the last date of all
    movements; dates without demand count as 0. ``days`` is the number of dates with that month and weekday.
    """
    dated = movements.where(F.col("product_id").isNotNull() & F.col(time_col).isNotNull()).select(
        "product_id", F.to_date(time_col).alias("date"), F.coalesce("quantity", F.lit(0)).alias("quantity"),
        F.lower("movement_type").isin(*OUTBOUND_TYPES).alias("out"))
    slot = [F.month("date").alias("month"), (F.weekday("date") + 1).cast("int").alias("weekday")]
    # At most 84 rows: every month and weekday with dates in the history.
    calendar = (dated.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("date")).groupBy(*slot).agg(F.count("*").alias("days"))).collect()
    slots = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in zip(("month", "weekday", "days"), c, ("int", "int", "bigint"))])
                      for c in calendar]) if calendar else F.array().cast("array<struct<month:int,weekday:int,days:bigint>>")
    demand = dated.where("out").groupBy("product_id", *slot).agg(F.sum("quantity").cast("double").alias("total"))
    wanted = demand.select("product_id").distinct().select("product_id", F.inline(slots))
    return wanted.join(demand, ["product_id", "month", "weekday"], "left").select(
        "product_id", "month", "weekday", "days", (F.coalesce("total", F.lit(0.0)) / F.col("days")).alias("baseline_qty"))


def stockout_periods(legs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Longest stretches without stock per (product, warehouse): start, end and lowest balance.

    Legs of one instant count together. All instants of a stretch have the same next instant with stock, which
    ends it; a stretch that lasts has no end. Keys are cut into ranges of about equally many instants, and a task
    takes about ``rows_per_task`` of them, so neither a busy key nor a long ledger makes a task larger.
    """
    instants = by_range(legs.groupBy(*KEY, "moved_at").agg(F.sum("delta").alias("_change")), [*KEY, "moved_at"])
    divided = instants.repartition(instants.count() // rows_per_task + 1, *KEY, "_part")
    balances = keyed_running_sums(divided, KEY, "_part", [F.col("moved_at")], {"_balance": F.col("_change")}).withColumn(
        "_stocked_at", F.when(F.col("_balance") > 0, F.col("moved_at")))
    return next_payload(balances, KEY, "_part", ["moved_at"], "_stocked_at", "ended_at").where("_balance <= 0").groupBy(
        *KEY, "ended_at").agg(F.min("moved_at").alias("started_at"), F.min("_balance").cast(QTY).alias("lowest_balance")).select(
        *KEY, "started_at", "ended_at", "lowest_balance")


def allocate_orders(snapshot: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What each open line of a confirmed sales order gets from stock, first come first served.

    All reservations are made anew from ``quantity + reserved_quantity`` of the snapshot (one row per key). Lines of orders
    without a warehouse, or without a product, get nothing.
    """
    zero = F.lit(0).cast(QTY)
    confirmed = orders.where(F.col("status").isin(*OPEN_SALES_STATUSES)).select("sales_order_id", "warehouse_id", "order_date")
    wanted = lines.join(confirmed, "sales_order_id").select(
        "sod_id", "sales_order_id", *KEY, "order_date",
        (F.col("quantity") - F.coalesce("shipped_quantity", zero)).cast(QTY).alias("open_qty")).where("open_qty > 0")
    pools = snapshot.select(*KEY, F.greatest(F.col("quantity") + F.coalesce("reserved_quantity", zero), zero).alias("_pool"))
    placed = F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    served = keyed_running_sums(
        wanted.where(placed).withColumn("_day", F.coalesce(F.unix_date("order_date"), F.lit(-(2 ** 31)))), KEY, "_day",
        [F.col("sales_order_id"), F.col("sod_id")], {"_upto": F.col("open_qty")}, key_attributes=pools)
    left = F.coalesce("_pool", zero) - (F.col("_upto") - F.col("open_qty"))
    got = served.withColumn("allocated_qty", F.greatest(zero, F.least("open_qty", left)).cast(QTY)).unionByName(
        wanted.where(~placed).withColumn("allocated_qty", zero), allowMissingColumns=True)
    return got.select("sod_id", "sales_order_id", *KEY, "open_qty", "allocated_qty",
                      (F.col("open_qty") - F.col("allocated_qty")).cast(QTY).alias("backorder_qty"))


def reserve(snapshot: DataFrame, allocated: DataFrame) -> DataFrame:
    """The snapshot with the allocated quantities reserved, and everything else free."""
    zero = F.lit(0).cast(QTY)
    held = allocated.groupBy(*KEY).agg(F.sum("allocated_qty").alias("_held"))
    stock = F.col("quantity") + F.coalesce("reserved_quantity", zero)
    return snapshot.join(held, KEY, "left").withColumn("_held", F.coalesce("_held", zero)).withColumns(
        {"quantity": (stock - F.col("_held")).cast(QTY), "reserved_quantity": F.col("_held").cast(QTY)}).select(*snapshot.columns)


def stock_shortages(snapshot: DataFrame, products: DataFrame, suppliers: DataFrame, purchase_orders: DataFrame,
                    lines: DataFrame) -> DataFrame:
    """Keys whose stock and open purchases stay below their thresholds, with supplier and price.

    ``supplier_id`` is null where the product, or its supplier, is unknown.
    """
    zero = F.lit(0).cast(QTY)
    expected = purchase_orders.where(F.col("status").isin(*OPEN_PURCHASE_STATUSES)).select("purchase_order_id", "warehouse_id")
    coming = lines.join(expected, "purchase_order_id").groupBy(*KEY).agg(F.sum(F.greatest(
        F.col("quantity") - F.coalesce("received_quantity", zero), zero)).alias("_coming"))
    need = F.coalesce("reorder_point", zero) + F.coalesce("safety_stock", zero) - F.col("quantity") - F.coalesce("_coming", zero)
    short = snapshot.join(coming, KEY, "left").select(*KEY, need.cast(QTY).alias("quantity")).where("quantity > 0")
    known = products.join(suppliers.select("supplier_id"), "supplier_id").select(
        "product_id", "supplier_id", F.col("purchase_price").cast(QTY).alias("unit_price"))
    return short.join(known, "product_id", "left")


def draft_orders(shortages: DataFrame, last_order_id: int) -> DataFrame:
    """One order per supplier and warehouse with a line per short product; ids follow ``last_order_id``."""
    amount = F.col("quantity") * F.coalesce("unit_price", F.lit(0).cast(QTY))
    orders = shortages.where("supplier_id is not null").groupBy("supplier_id", "warehouse_id").agg(
        F.sum(amount).cast("decimal(38,8)").alias("total_amount"))
    numbered = assign_ids(orders, [("supplier_id", True), ("warehouse_id", True)], last_order_id + 1, "purchase_order_id")
    return shortages.join(numbered, ["supplier_id", "warehouse_id"]).select(
        "purchase_order_id", "supplier_id", "warehouse_id", "product_id", "quantity", "unit_price", "total_amount")


def category_sales(categories: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipped units, revenue and cost per category, subcategories included; ``own_units`` without them."""
    money = "decimal(38,8)"
    zero = F.lit(0).cast(QTY)
    units = F.coalesce("shipped_quantity", zero)
    sold = (lines.join(orders.where("status = 'SHIPPED'").select("sales_order_id"), "sales_order_id").groupBy("product_id")
            .agg(F.sum(units).alias("units"), F.sum(units * F.coalesce("unit_price", zero)).alias("revenue")))
    own = (sold.join(products.select("product_id", "category_id", "purchase_price"), "product_id")
           .withColumn("cost", F.col("units").cast("decimal(22,4)") * F.coalesce("purchase_price", F.lit(0)).cast("decimal(14,4)"))
           .groupBy("category_id").agg(*[F.sum(c).alias(c) for c in ("units", "revenue", "cost")]))
    reach = covered_nodes(categories, "category_id", "parent_category_id")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return reach.join(own.withColumnRenamed("category_id", "node"), "node", "left").groupBy(F.col("ancestor").alias("category_id")).agg(
        total(F.when(F.col("node") == F.col("ancestor"), F.col("units")), "decimal(28,4)").alias("own_units"),
        total("units", "decimal(28,4)").alias("units"), total("revenue", money).alias("revenue"), total("cost", money).alias("cost"))
