"""Stock valuation against receipt cost layers.

Methods, chosen by their exact (case-sensitive) names:

* ``FIFO`` prices the on-hand quantity from the oldest remaining layers;
* ``LIFO`` prices it from the newest remaining layers;
* ``AVG`` is the cost of everything ever received into the key's layers,
  whatever is on hand (it never divides);
* ``WEIGHTED_AVG`` is the on-hand quantity times the receipt-weighted mean
  unit cost of the key's costed layers.

For FIFO and LIFO each layer takes ``min(remaining, max(0, Q - prior))``,
where ``prior`` is the remaining quantity of the layers before it in the
chosen order; uncovered units and non-positive stock are worth 0, and a null
unit cost counts as 0. ``prior`` is a per-key running sum computed in two
levels (per key and hour of receipt, then over the hourly totals). One scan serves both
methods: what lies before a layer in LIFO order is the key's total less everything up to it in
FIFO order. Each stock row finds the one layer its quantity reaches by a next-row lookup along
the quantity axis, which is cut into ranges of about equally many rows, so a hot key is neither
scanned in one task nor paired row by row with its layers, however large a single quantity is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import KEY, QTY
from ledgerlake.operators.scans import by_range, keyed_running_sums, next_payload

METHODS = ("FIFO", "LIFO", "AVG", "WEIGHTED_AVG")
VALUE = "decimal(38,8)"
PART = "decimal(30,8)"
RUN_QTY = "decimal(28,4)"
LAYER_CHUNK_SECONDS = 3600


def check_method(method: str) -> str:
    """Return ``method`` if it is a supported name (exact case), else raise ``ValueError``."""
    if method not in METHODS:
        raise ValueError(f"unknown valuation method {method!r}; expected one of {', '.join(METHODS)}")
    return method


def _cost() -> Column:
    """What is left of a layer times its unit cost (null as 0), exact to eight places."""
    return (F.col("remaining_qty") * F.coalesce(F.col("unit_cost"), F.lit(0).cast(QTY))).cast(PART)


def layer_bounds(layers: DataFrame, methods: tuple[str, ...], tie: str, most: DataFrame) -> DataFrame:
    """Where each layer ends on its key's quantity axis, for each of ``methods``: ``method, _v, _layer``.

    ``_layer`` holds the remaining quantity (``prior``) and the value of the layers before it, and its unit cost. Used-up layers, and
    those beyond the largest quantity on hand (``_most`` of ``most``), can't be reached and are left out.
    """
    hour = F.floor(F.unix_seconds("received_at") / F.lit(LAYER_CHUNK_SECONDS))
    run = keyed_running_sums(layers.where("remaining_qty > 0").withColumn("_chunk", hour), KEY, "_chunk", [F.col("received_at"), F.col(tie)],
                             {"_upto": F.col("remaining_qty"), "_value": _cost()}, key_totals=True, key_attributes=most)
    before = {"FIFO": (F.col("_upto") - F.col("remaining_qty"), F.col("_value").cast(PART) - _cost()),
              "LIFO": (F.col("_total__upto") - F.col("_upto"), F.col("_total__value").cast(PART) - F.col("_value").cast(PART))}
    layer = lambda prior, value: F.struct(prior.cast(RUN_QTY).alias("prior"), value.cast(PART).alias("value_before"), F.col("unit_cost").cast(QTY).alias("unit_cost"))
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), layer(*before[m]).alias("_layer")) for m in methods]))
    return run.select(*KEY, "_most", "remaining_qty", each.alias("_x")).select(*KEY, "_most", "remaining_qty", "_x.*").where(
        F.col("_layer.prior") < F.col("_most")).select("method", *KEY, (F.col("_layer.prior") + F.col("remaining_qty")).cast(RUN_QTY).alias("_v"), "_layer")


def lookup_rows(asked: DataFrame, layers: DataFrame, methods: tuple[str, ...], tie: str, partitions: int | None = None) -> DataFrame:
    """Quantities (``_kind`` 0) and layer bounds (1) along each key's quantity axis, in ranges ``_part`` of about equally many rows."""
    most = asked.groupBy(*KEY).agg(F.max("_q").alias("_most"))
    bounds = layer_bounds(layers, methods, tie, most).withColumn("_kind", F.lit(1))
    queries = asked.select(F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"), *KEY, F.col("_q").cast(RUN_QTY).alias("_v"), F.lit(0).alias("_kind"), "_q")
    return by_range(queries.unionByName(bounds, allowMissingColumns=True), ["method", *KEY, "_v", "_kind"], partitions)


def value_rows_by_layers(stock: DataFrame, row_key: list[str], layers: DataFrame, methods: tuple[str, ...],
                         tie: str = "batch_id", partitions: int | None = None) -> DataFrame:
    """``method`` and ``total_value`` per stock row (identified by ``row_key``) under FIFO, LIFO or both.

    A row with quantity Q takes whole layers while their running total stays
    within Q and part of the first layer that reaches it, so its value is
    ``value_before + cost * (Q - prior)`` of the first layer whose bound
    reaches Q, or the key's whole layer value when no layer does; Q <= 0 is
    worth 0. That first layer is found once per different quantity of a key, by merging
    quantities and layer bounds along the quantity axis (a next-row lookup).
    """
    extra = [k for k in KEY if k not in row_key]
    rows = stock.select(F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"), *row_key, *extra, F.col("quantity").alias("_q"))
    asked = stock.select(*KEY, F.col("quantity").alias("_q")).where("_q > 0").distinct()
    # A quantity sorts before a layer bound of the same value: a bound equal to Q reaches it.
    found = next_payload(lookup_rows(asked, layers, methods, tie, partitions), ["method", *KEY], "_part", ["_v", "_kind"],
                         "_layer", "_reach").where("_kind = 0").select("method", *KEY, "_q", "_reach")
    totals = layers.groupBy(*KEY).agg(F.sum(_cost()).alias("_key_value"))
    reach = F.col("_reach")
    gap = (F.col("_q") - reach["prior"]).cast(QTY)
    partial = reach["value_before"] + F.coalesce(reach["unit_cost"], F.lit(0).cast(QTY)) * gap
    priced = found.join(totals, KEY, "left").select("method", *KEY, "_q", F.when(reach.isNotNull(), partial.cast(VALUE)).otherwise(
        F.coalesce(F.col("_key_value"), F.lit(0)).cast(VALUE)).alias("_value"))
    return rows.join(priced, ["method", *KEY, "_q"], "left").select(
        "method", *row_key, *extra, F.col("_q").alias("total_qty"),
        F.when(F.col("_q") <= 0, F.lit(0)).otherwise(F.col("_value")).cast(VALUE).alias("total_value"))


def usable_layers(receipts: DataFrame) -> DataFrame:
    """Stored receipt layers with a known, non-negative remaining quantity."""
    return receipts.filter(F.col("remaining_qty").isNotNull() & (F.col("remaining_qty") >= 0))


def valuation_fifo(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    return value_rows_by_layers(stock, ["stock_id"], usable_layers(receipts), ("FIFO",)).drop("method")


def valuation_lifo(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    return value_rows_by_layers(stock, ["stock_id"], usable_layers(receipts), ("LIFO",)).drop("method")


def valuation_avg(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """Cost of everything received into the key's layers (both cost and remaining known)."""
    costs = (receipts.filter(F.col("unit_cost").isNotNull() & F.col("remaining_qty").isNotNull())
             .groupBy(*KEY).agg(F.sum(F.col("received_qty") * F.col("unit_cost")).alias("_value")))
    return (stock.select("stock_id", *KEY, F.col("quantity").alias("total_qty"))
            .join(costs, KEY, "left")
            .select("stock_id", *KEY, "total_qty", F.coalesce("_value", F.lit(0)).cast(VALUE).alias("total_value")))


def valuation_weighted_avg(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """On-hand quantity times the receipt-weighted unit cost of the costed layers (double)."""
    costs = (receipts.filter(F.col("unit_cost").isNotNull()).groupBy(*KEY)
             .agg(F.sum(F.col("received_qty") * F.col("unit_cost")).alias("_cost"),
                  F.sum("received_qty").alias("_qty")))
    avg_cost = F.try_divide(F.col("_cost").cast("double"), F.col("_qty").cast("double"))
    return (stock.select("stock_id", *KEY, F.col("quantity").alias("total_qty"))
            .join(costs, KEY, "left")
            .select("stock_id", *KEY, "total_qty",
                    F.coalesce(F.col("total_qty").cast("double") * avg_cost, F.lit(0.0)).alias("total_value")))


VALUATIONS = {
    "FIFO": valuation_fifo,
    "LIFO": valuation_lifo,
    "AVG": valuation_avg,
    "WEIGHTED_AVG": valuation_weighted_avg,
}


def stock_value(stock: DataFrame, receipts: DataFrame, method: str) -> DataFrame:
    """Value every stock row under ``method`` (exact name; anything else raises before planning)."""
    return VALUATIONS[check_method(method)](stock, receipts)


def stock_valuation(stock: DataFrame, receipts: DataFrame, methods=METHODS) -> DataFrame:
    """Every stock row under each method, stacked, with the value as a double."""
    for m in methods:
        check_method(m)
    by_layers = tuple(m for m in METHODS[:2] if m in methods)  # one scan of the layers for both
    parts = [value_rows_by_layers(stock, ["stock_id"], usable_layers(receipts), by_layers)] if by_layers else []
    parts += [stock_value(stock, receipts, m).withColumn("method", F.lit(m)) for m in dict.fromkeys(methods) if m not in by_layers]
    parts = [p.select("method", "stock_id", *KEY, "total_qty", F.col("total_value").cast("double").alias("total_value")) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valuation_from_ledger(balances: DataFrame, layers: DataFrame) -> DataFrame:
    """FIFO value of ledger balances against ledger-built layers (remaining > 0, oldest first)."""
    open_layers = layers.filter(F.col("remaining_qty") > 0)
    return value_rows_by_layers(balances, KEY, open_layers, ("FIFO",), tie="movement_id").drop("method")
