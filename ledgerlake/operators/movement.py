"""Movement analytics per product: daily totals, averages, peaks and 30-day trend.

Input: movements with ``product_id``, ``quantity`` and an ``event_time``
(see :func:`ledgerlake.operators.cleaning.resolve_event_time`). Quantities
of all types are added as stored, without a sign by direction.

The summary is two stacked aggregates: per (product, day), which also carries
each row's trailing-window contribution, then per product. The only global
value, the latest event time, is a one-row aggregate attached to every row by
a broadcast of that single row; it is computed in the same plan, so the scan
and the dedupe exchange it shares with the main aggregate are reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 30


def daily_movement(movements: DataFrame) -> DataFrame:
    """Total quantity per product and UTC calendar day; idle days have no row."""
    return (movements.groupBy("product_id", F.to_date("event_time").alias("date"))
            .agg(F.sum("quantity").cast("double").alias("quantity")))


def daily_avg_peak(movements: DataFrame) -> DataFrame:
    """Mean and maximum daily total over each product's active days."""
    return (daily_movement(movements).groupBy("product_id")
            .agg(F.avg("quantity").alias("avg_daily"), F.max("quantity").alias("peak_daily")))


def _with_latest_time(movements: DataFrame) -> DataFrame:
    """Every row with ``_t``, the table's latest event time.

    The other side is a global aggregate, exactly one row, so broadcasting it
    is always safe and pairs each row with that single value only.
    """
    latest = F.broadcast(movements.agg(F.max("event_time").alias("_t")))
    return movements.crossJoin(latest)


def _window_flags(days: int):
    t = F.col("_t")
    lo1 = t - F.make_dt_interval(F.lit(days))
    lo2 = t - F.make_dt_interval(F.lit(2 * days))
    e = F.col("event_time")
    in_w1 = (e >= lo1) & (e <= t)
    in_w2 = (e >= lo2) & (e < lo1)
    return in_w1, in_w2


def _daily_with_windows(movements: DataFrame, days: int) -> DataFrame:
    in_w1, in_w2 = _window_flags(days)
    return (_with_latest_time(movements)
            .groupBy("product_id", F.to_date("event_time").alias("date"))
            .agg(F.sum("quantity").alias("day_qty"),
                 F.sum(F.when(in_w1, F.col("quantity"))).alias("w1"),
                 F.sum(F.when(in_w2, F.col("quantity"))).alias("w2")))


def trailing_windows(movements: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Quantity in [T-30d, T] and in [T-60d, T-30d), T the table's latest event time."""
    return (_daily_with_windows(movements, days).groupBy("product_id")
            .agg(F.coalesce(F.sum("w1").cast("double"), F.lit(0.0)).alias("w1_qty"),
                 F.coalesce(F.sum("w2").cast("double"), F.lit(0.0)).alias("w2_qty")))


def _trend(w1="w1_qty", w2="w2_qty"):
    return F.when(F.col(w2) > 0, (F.col(w1) - F.col(w2)) / F.col(w2))


def movement_trend(movements: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """(w1 - w2) / w2 when w2 is positive, as a fraction."""
    return trailing_windows(movements, days).select("product_id", _trend().alias("trend_pct"))


def movement_summary(movements: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Mean and peak daily quantity, both trailing windows and their trend, per product."""
    return (_daily_with_windows(movements, days).groupBy("product_id")
            .agg(F.avg(F.col("day_qty").cast("double")).alias("avg_daily"),
                 F.max(F.col("day_qty").cast("double")).alias("peak_daily"),
                 F.coalesce(F.sum("w1").cast("double"), F.lit(0.0)).alias("w1_qty"),
                 F.coalesce(F.sum("w2").cast("double"), F.lit(0.0)).alias("w2_qty"))
            .withColumn("trend_pct", _trend()))
