"""Month-end balances as they were known at the time, against what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import KEY, QTY, movement_legs, validate_movements


def _month(c: str):
    """Months since year 0 of a timestamp (UTC)."""
    return F.year(c) * 12 + F.month(c) - 1


def closing_restatements(movements: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Month-end balances that late or corrected movements have changed since.

    ``movements`` holds every delivered version. A version counts in the reported balances from the month in which it both
    happened and was known, until the month in which its successor arrived. The last version counts in the final balances from
    the month in which it happened. So each version gives at most three changes, whatever the number of months, and
    they are summed per key and month before running sums are taken.
    """
    versions = Window.partitionBy("movement_id").orderBy(F.col("modified_date").asc_nulls_first())
    # Of repeated deliveries only the last keeps a stretch of time in which it counts.
    dated = movements.withColumns({"_next": F.lead("modified_date").over(versions), "_is_last": F.lead("movement_id").over(versions).isNull()})
    # A missing date is the oldest, so a successor without one is a repeated delivery.
    dated = dated.where("_is_last or _next is not null").withColumns({
        "_from": F.greatest(_month("created_at"), _month("modified_date")), "_until": _month("_next"), "_created": _month("created_at")})
    valid = validate_movements(dated, products, warehouses).where("valid")
    spans = valid.select("movement_id", "_from", "_until", "_created", "_is_last", *[c for c in movements.columns if c != "movement_id"])
    # The legs carry no further columns; one struct per movement takes the months along in place of its id.
    legs = movement_legs(spans.withColumn("movement_id", F.struct("_from", "_until", "_created", "_is_last"))).select(*KEY, "delta", "movement_id.*")
    zero = F.lit(0).cast(QTY)
    change = lambda month, reported, final: F.struct(month.alias("at"), reported.alias("reported"), final.alias("final"))
    delta, counted = F.col("delta"), F.col("_until").isNull() | (F.col("_from") < F.col("_until"))
    changes = legs.select(*KEY, F.inline(F.filter(F.array(
        F.when(counted, change(F.col("_from"), delta, zero)),
        F.when(counted & F.col("_until").isNotNull(), change(F.col("_until"), (-delta).cast(QTY), zero)),
        F.when(F.col("_is_last"), change(F.col("_created"), zero, delta))), lambda x: x.isNotNull())))
    monthly = changes.groupBy(*KEY, "at").agg(F.sum("reported").alias("reported"), F.sum("final").alias("final"))
    key = Window.partitionBy(*KEY).orderBy("at")
    last = movements.agg(F.max(_month("created_at")).alias("_last"))
    balances = monthly.crossJoin(F.broadcast(last)).select(
        *KEY, "at", F.sum("reported").over(key).cast(QTY).alias("reported_qty"), F.sum("final").over(key).cast(QTY).alias("final_qty"),
        F.least(F.coalesce(F.lead("at").over(key) - 1, "_last"), "_last").alias("_upto"))
    # A difference lasts until the next change.
    return balances.where("reported_qty <> final_qty and at <= _upto").withColumn("_m", F.explode(F.sequence("at", "_upto"))).select(
        F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1)).alias("month"), *KEY, "reported_qty", "final_qty",
        (F.col("final_qty") - F.col("reported_qty")).cast("decimal(19,4)").alias("difference"))
