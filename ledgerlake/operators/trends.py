"""What is usual for a product: smoothed demand, unusual movements, and how many products move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import OUTBOUND_TYPES

SMOOTHING = 0.2
# Days whose weights are computed relative to one date; over longer spans they would leave the range of a double.
SPAN_DAYS = 256
UNITS_PER_QTY = 10_000
SKETCH_SIZE = 13  # log2 of the registers of a sketch: a relative error of about 1 %


def smoothed_demand(movements: DataFrame, smoothing: float = SMOOTHING, time_col: str = "modified_date") -> DataFrame:
    """Exponentially smoothed daily demand per product, on dates with demand and on the last date of the history.

    The level starts as the first day's demand. Every later day counts ``smoothing``, and what came before loses that share.
    Demand is first summed by day, so a busy product has no more rows than there are days. Levels are running sums of
    demand, weighted by how long ago it was, within spans of ``SPAN_DAYS``; what earlier spans leave is added.
    """
    dated = movements.where(F.col("product_id").isNotNull() & F.col(time_col).isNotNull()).select(
        "product_id", F.to_date(time_col).alias("date"), F.coalesce("quantity", F.lit(0)).alias("quantity"),
        F.lower("movement_type").isin(*OUTBOUND_TYPES).alias("out"))
    daily = dated.where("out").groupBy("product_id", "date").agg(F.sum("quantity").cast("double").alias("demand_qty"))
    firsts = daily.groupBy("product_id").agg(F.min("date").alias("_first"))
    last = dated.agg(F.max("date").alias("date"))  # one row
    closing = firsts.crossJoin(F.broadcast(last)).select("product_id", "date", F.lit(0.0).alias("demand_qty"))
    days = daily.unionByName(closing).groupBy("product_id", "date").agg(F.sum("demand_qty").alias("demand_qty")).join(firsts, "product_id")

    keep, day = 1 - smoothing, F.unix_date("date")
    share = F.when(F.col("date") == F.col("_first"), 1.0).otherwise(smoothing)
    placed = days.withColumns({"_span": F.floor(day / SPAN_DAYS), "_at": F.pmod(day, F.lit(SPAN_DAYS))})
    upto = Window.partitionBy("product_id", "_span").orderBy("date")
    run = placed.withColumn("_sum", F.sum(F.col("demand_qty") * share * F.pow(F.lit(keep), -F.col("_at"))).over(upto))
    left = F.max_by("_sum", "date") * keep ** (SPAN_DAYS - 1)  # of a span's demand, on its last day
    before = Window.partitionBy("product_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = run.groupBy("product_id", "_span").agg(left.alias("_left")).withColumn(
        "_earlier", F.collect_list(F.struct("_span", "_left")).over(before))
    carried = F.aggregate("_earlier", F.lit(0.0), lambda total, s: total + s["_left"] * F.pow(
        F.lit(keep), SPAN_DAYS * (F.col("_span") - s["_span"] - 1).cast("double")))
    level = F.pow(F.lit(keep), F.col("_at")) * (F.col("_sum") + keep * F.col("_carried"))
    return run.join(spans.select("product_id", "_span", carried.alias("_carried")), ["product_id", "_span"]).select(
        "product_id", "date", "demand_qty", level.alias("level"))


def movement_anomalies(movements: DataFrame, limit: float = 5.0) -> DataFrame:
    """Movements whose quantity differs from the product's median by more than ``limit`` times the usual difference.

    Both medians are exact. They are taken over the number of movements per product and quantity, so a busy product
    costs no more than its different quantities. Movements without a product or quantity are left out.
    """
    # Quantities in whole ten-thousandths, which doubles hold exactly, as they do halves and quarters of them.
    units = (F.col("quantity") * UNITS_PER_QTY).cast("double")
    rows = movements.where("product_id is not null and quantity is not null")
    counts = rows.groupBy("product_id", units.alias("_units")).agg(F.count("*").alias("_n"))
    usual = counts.groupBy("product_id").agg(F.percentile("_units", F.lit(0.5), F.col("_n")).alias("_usual"))
    apart = F.abs(F.col("_units") - F.col("_usual"))
    spread = counts.join(usual, "product_id").groupBy("product_id").agg(
        F.first("_usual").alias("_usual"), F.percentile(apart, F.lit(0.5), F.col("_n")).alias("_spread"))
    return rows.join(spread, "product_id").where(F.abs(units - F.col("_usual")) > limit * F.col("_spread")).select(
        "movement_id", "product_id", "quantity", (F.col("_usual") / UNITS_PER_QTY).alias("usual_qty"), (F.col("_spread") / UNITS_PER_QTY).alias("spread"))


def daily_product_sketches(movements: DataFrame) -> DataFrame:
    """A sketch of the products that moved per ``warehouse_id`` and ``date``, at either end of a movement.

    Sketches can be merged: those of further movements are simply added to the table, also for dates it holds already.
    Days on which movements name no warehouse have a row without one.
    """
    ends = F.array_distinct(F.array_compact(F.array("from_warehouse_id", "to_warehouse_id")))
    return movements.where("product_id is not null and created_at is not null").select(
        F.to_date("created_at").alias("date"), F.col("product_id").cast("long").alias("_product"), F.explode_outer(ends).alias("warehouse_id")).groupBy(
        "warehouse_id", "date").agg(F.hll_sketch_agg("_product", SKETCH_SIZE).alias("products"))


def _estimate(sketch):
    # A merged sketch is read by its registers alone, so the order in which products arrived can't change the number.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def products_between(sketches: DataFrame, first, last) -> DataFrame:
    """About how many different products moved per warehouse from the date ``first`` to ``last``."""
    within = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return sketches.where(within & F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.hll_union_agg("products").alias("_all")).select("warehouse_id", _estimate(F.col("_all")).alias("products"))


def products_in_trailing_days(sketches: DataFrame, days: int = 30) -> DataFrame:
    """About how many different products moved per warehouse in the ``days`` up to every date of the table: ``products_<days>d``."""
    calendar = sketches.agg(F.min("date").alias("_from"), F.max("date").alias("_to")).where("_from is not null")  # one row
    every = sketches.where("warehouse_id is not null").select("warehouse_id").distinct().crossJoin(F.broadcast(calendar)).select(
        "warehouse_id", F.explode(F.sequence("_from", "_to")).alias("date"))
    # One sketch per date first, then each counts for the dates that reach back to it.
    merged = sketches.where("warehouse_id is not null").groupBy("warehouse_id", "date").agg(F.hll_union_agg("products").alias("products"))
    reached = merged.select("warehouse_id", "products", F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")).groupBy(
        "warehouse_id", "date").agg(F.hll_union_agg("products").alias("_all"))
    return every.join(reached, ["warehouse_id", "date"], "left").select(
        "warehouse_id", "date", F.coalesce(_estimate(F.col("_all")), F.lit(0)).alias(f"products_{days}d"))
