"""Supply planning: lead times, safety stock and transfers between warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import KEY, QTY

LANE = ["supplier_id", "warehouse_id"]


def smallest_covering(value: str, weight: str, percent: int, keys: list[str]) -> Column:
    """``value`` where rows up to it, in ascending order, reach ``percent`` of the key's ``weight``; else null.

    The smallest such value is the percentile. Integer weights make it exact.
    """
    key = Window.partitionBy(*keys)
    upto = F.sum(weight).over(key.orderBy(value))
    return F.when(upto * 100 >= F.sum(weight).over(key) * percent, F.col(value))


def lead_times(purchase_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Days from order to last delivery per supplier and receiving warehouse: median and 90th percentile.

    Only orders with status RECEIVED, a supplier, a warehouse and a dated delivery count. Those delivered before they were
    ordered are booked wrongly and left out. Orders are first counted by their number of days, so that
    the percentiles of a busy supplier are taken from few rows.
    """
    received = receipts.where("purchase_order_id is not null").groupBy("purchase_order_id").agg(F.max("received_at").alias("received_at"))
    days = F.datediff(F.to_date("received_at"), "order_date")
    counted = (purchase_orders.where("status = 'RECEIVED' and supplier_id is not null and warehouse_id is not null")
               .join(received, "purchase_order_id").withColumn("days", days).where("days >= 0")
               .groupBy(*LANE, "days").agg(F.count("*").alias("n")))
    return counted.withColumns({f"p{p}": smallest_covering("days", "n", p, LANE) for p in (50, 90)}).groupBy(*LANE).agg(
        F.sum("n").alias("orders"), F.min("p50").alias("median_days"), F.min("p90").alias("p90_days"))


def safety_stock(issues: DataFrame, products: DataFrame, lead: DataFrame, service_percent: int = 95) -> DataFrame:
    """Reorder point and safety stock per product and warehouse from the demand during a lead time.

    ``issues`` are valid OUT movements. For every stretch of as many days as a delivery takes (``p90_days`` of ``lead``, at least
    one), the demand is summed. The mean over all stretches is the reorder point. ``peak_qty`` covers ``service_percent`` of them, and the
    safety stock is what it adds to the mean. Without a lead time all figures are null; a lead time longer than
    the history leaves only ``lead_days``.

    The sum of a sliding stretch changes only where a day with demand enters or leaves it. So each such day gives two
    changes, and the work follows the days with demand, not the length of the history.
    """
    daily = issues.groupBy("product_id", F.col("from_warehouse_id").alias("warehouse_id"), F.to_date("created_at").alias("date")).agg(
        F.sum("quantity").alias("qty"))
    # One row: the days that the history spans.
    span = issues.agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last"))
    days = F.greatest("p90_days", F.lit(1))
    suppliers = products.where("supplier_id is not null").select("product_id", "supplier_id")
    planned = (daily.join(suppliers, "product_id", "left").join(lead.select(*LANE, days.alias("lead_days")), LANE, "left")
               .crossJoin(F.broadcast(span)).withColumn("day", F.datediff("date", "first"))
               .withColumn("stretches", F.datediff("last", "first") + 2 - F.col("lead_days")))
    # Stretches are numbered by their first day. A day's demand enters with stretch day - lead_days + 1 and leaves with day + 1.
    change = lambda at, qty: F.struct(at.cast("int").alias("at"), qty.cast("decimal(38,4)").alias("change"))
    enters = F.greatest(F.col("day") - F.col("lead_days") + 1, F.lit(0))
    changes = planned.where("stretches > 0").select(*KEY, "stretches", F.inline(F.array(
        change(F.lit(0), F.lit(0)), change(enters, F.col("qty")), change(F.col("day") + 1, -F.col("qty"))))).where("at < stretches")
    key = Window.partitionBy(*KEY).orderBy("at")
    sums = changes.groupBy(*KEY, "stretches", "at").agg(F.sum("change").alias("change")).select(
        *KEY, "stretches", F.sum("change").over(key).cast("decimal(28,4)").alias("demand"),
        (F.coalesce(F.lead("at").over(key), "stretches") - F.col("at")).alias("n"))
    peak = smallest_covering("demand", "n", service_percent, KEY)
    figures = sums.withColumn("covering", peak).groupBy(*KEY).agg(
        (F.sum(F.col("demand") * F.col("n")).cast("double") / F.first("stretches")).alias("reorder_point"), F.min("covering").cast(QTY).alias("peak_qty"))
    keys = planned.groupBy(*KEY).agg(F.first("lead_days").alias("lead_days"))
    return keys.join(figures, KEY, "left").select(
        *KEY, "lead_days", "reorder_point", "peak_qty",
        F.when(F.col("peak_qty").isNotNull(), F.greatest(F.col("peak_qty").cast("double") - F.col("reorder_point"), F.lit(0.0))).alias("safety_stock"))


def transfer_proposals(snapshot: DataFrame) -> DataFrame:
    """Transfers from warehouses above their target stock to those below it, largest surplus and shortage first.

    ``snapshot`` has one row per product and warehouse. The target is reorder point plus safety stock. Surpluses and
    shortages of a product are laid out along one line each; units at the same place are moved. A product has
    at most one row per warehouse here, so its rows fit one task.
    """
    zero = F.lit(0).cast(QTY)
    over = F.col("quantity") - F.coalesce("reorder_point", zero) - F.coalesce("safety_stock", zero)
    line = Window.partitionBy("product_id", "is_surplus").orderBy(F.desc("units"), "warehouse_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = snapshot.select(*KEY, F.abs(over).alias("units"), (over > 0).alias("is_surplus")).where("units > 0").withColumn("end", F.sum("units").over(line))
    # From the far end back, each row knows the surplus and the shortage that reach its place.
    back = Window.partitionBy("product_id").orderBy(F.desc("end"), "is_surplus")
    here = lambda wanted: F.last(F.when(wanted, F.col("warehouse_id")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    moved = F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))
    return ends.select("product_id", here(F.col("is_surplus")).alias("from_warehouse_id"), here(~F.col("is_surplus")).alias("to_warehouse_id"),
                       moved.cast(QTY).alias("quantity")).where("from_warehouse_id is not null and to_warehouse_id is not null and quantity > 0")
