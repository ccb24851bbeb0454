"""Receipt cost layers built from the ledger.

Each credit leg opens a layer of ``received_qty``. Debits, in ledger order,
take from the key's oldest open layers first; the part of a debit that
exceeds everything on hand is a shortage and is charged to no later receipt.

With ``cum_in`` and ``cum_out`` the running credits and debits of a key
(including the current leg), the shortage so far is
``S = max(0, running max of (cum_out - cum_in))`` and the units taken from
layers so far are ``E = cum_out - S``, a non-decreasing quantity. A layer
covers the credit range ``(cum_in - q, cum_in]``, so at the end it keeps
``q - clamp(E_final - (cum_in - q), 0, q)``. It was emptied by the first debit
whose ``E`` reached its upper bound ``cum_in``.

Everything is computed with two-level scans: windows per (key, hour of the
leg) plus a window over the per-key chunk summaries, and for the emptying
debit a merge of layer bounds and debit positions along the quantity axis,
cut into ranges of about equally many rows. No step scans a whole
key in one task, and a receipt of any size fills no range. Issue costs do so only
for keys too large for one task; all others are scanned whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import CHUNK_SECONDS, KEY, QTY, with_chunk
from ledgerlake.operators.scans import ROWS_PER_TASK, by_key_size, by_range, keyed_running_sums, next_payload

# Quantities have four decimal places; scans run on exact integer counts of 1/10000 units.
UNITS_PER_QTY = 10_000

LAYER_COLUMNS = ["movement_id", "product_id", "warehouse_id", "received_qty", "remaining_qty",
                 "unit_cost", "received_at", "consumed_at"]


def to_units(c):
    """A ``decimal(18,4)`` quantity as an exact count of 1/10000 units (a long, fast to sum)."""
    return (c * F.lit(UNITS_PER_QTY)).cast("bigint")


def from_units(c):
    return (c.cast("decimal(38,0)") / F.lit(UNITS_PER_QTY)).cast(QTY)


def _whole_positions(legs: DataFrame) -> DataFrame:
    """What :func:`ledger_positions` gives, without the key's final E, each key scanned whole."""
    zero = F.lit(0).cast("bigint")
    received, asked = (F.when(side > 0, to_units(side)).otherwise(zero) for side in (F.col("delta"), -F.col("delta")))
    run = (Window.partitionBy(*KEY).orderBy("moved_at", "movement_id", "leg_no")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = legs.withColumns({"cum_in": F.sum(received).over(run), "cum_out": F.sum(asked).over(run)})
    lack = F.col("cum_out") - F.col("cum_in")
    short = F.greatest(zero, F.max(lack).over(run))
    short_before = F.greatest(zero, F.max(lack).over(run.rowsBetween(Window.unboundedPreceding, -1)))
    return summed.withColumns({"got": asked - (short - short_before), "taken": F.col("cum_out") - short})


def ledger_positions(legs: DataFrame, chunk_seconds: int) -> DataFrame:
    """Per leg, in 1/10000 units: cum_in, cum_out, taken (E so far), what the leg got (0 for credits), and the key's final E."""
    chunked = with_chunk(legs, chunk_seconds).withColumns({
        "_in": F.when(F.col("delta") > 0, to_units(F.col("delta"))).otherwise(F.lit(0).cast("bigint")),
        "_out": F.when(F.col("delta") < 0, to_units(-F.col("delta"))).otherwise(F.lit(0).cast("bigint")),
    })
    order = [F.col("moved_at"), F.col("movement_id"), F.col("leg_no")]
    w_run = (Window.partitionBy(*KEY, "_chunk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (chunked.withColumns({"_l_in": F.sum("_in").over(w_run), "_l_out": F.sum("_out").over(w_run)})
             .withColumn("_l_d", F.col("_l_out") - F.col("_l_in")))
    w_before = w_run.rowsBetween(Window.unboundedPreceding, -1)
    local = local.withColumns({"_l_maxd": F.max("_l_d").over(w_run), "_l_maxb": F.max("_l_d").over(w_before)})

    chunks = (local.groupBy(*KEY, "_chunk")
              .agg(F.max("_l_in").alias("_t_in"), F.max("_l_out").alias("_t_out"), F.max("_l_d").alias("_t_maxd")))
    w_prev = Window.partitionBy(*KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    w_key = Window.partitionBy(*KEY)
    zero = F.lit(0).cast("bigint")
    chunks = chunks.withColumns({
        "_o_in": F.coalesce(F.sum("_t_in").over(w_prev), zero),
        "_o_out": F.coalesce(F.sum("_t_out").over(w_prev), zero),
    }).withColumn("_peak", F.col("_o_out") - F.col("_o_in") + F.col("_t_maxd"))
    chunks = chunks.withColumns({
        "_p_before": F.max("_peak").over(w_prev),
        "_e_final": F.sum("_t_out").over(w_key) - F.greatest(F.lit(0), F.max("_peak").over(w_key)),
    }).drop("_t_in", "_t_out", "_t_maxd", "_peak")

    joined = local.join(chunks, [*KEY, "_chunk"])
    run_max = F.greatest(F.col("_p_before"), F.col("_o_out") - F.col("_o_in") + F.col("_l_maxd"))
    before = F.greatest(F.lit(0), F.col("_p_before"), F.col("_o_out") - F.col("_o_in") + F.col("_l_maxb"))
    return joined.select(
        *legs.columns,
        # A debit gets what it asks for, less what it adds to the shortage.
        (F.col("_out") - F.greatest(F.col("_o_out") - F.col("_o_in") + F.col("_l_d") - before, F.lit(0))).alias("got"),
        (F.col("_o_in") + F.col("_l_in")).alias("cum_in"),
        (F.col("_o_out") + F.col("_l_out")).alias("cum_out"),
        ((F.col("_o_out") + F.col("_l_out")) - F.greatest(F.lit(0), run_max)).alias("taken"),
        F.col("_e_final").alias("taken_final"),
    )


def merged_positions(positions: DataFrame) -> DataFrame:
    """Layers (``_kind`` 0) at their upper bounds and debits (1) at what was taken so far, along each key's quantity axis ``_v``."""
    # Every leg is either a layer (a credit, at its upper bound cum_in) or a debit (at taken).
    q = to_units(F.col("delta"))
    is_layer = F.col("delta") > 0
    consumed = F.least(q, F.greatest(F.lit(0).cast("bigint"), F.col("taken_final") - (F.col("cum_in") - q)))
    # Debits during a shortage take nothing and empty no layer.
    return positions.where(is_layer | (F.col("got") > 0)).select(
        *KEY, "moved_at", "movement_id", "leg_no",
        F.when(is_layer, F.col("cum_in")).otherwise(F.col("taken")).alias("_v"),
        F.when(is_layer, 0).otherwise(1).alias("_kind"),
        F.when(~is_layer, F.col("moved_at")).alias("_debit_at"),
        F.when(is_layer, F.col("delta")).cast(QTY).alias("received_qty"),
        F.when(is_layer, from_units(q - consumed)).alias("remaining_qty"),
        F.when(is_layer, F.col("unit_cost")).alias("unit_cost"),
    )


def _layers_with_emptying(positions: DataFrame, partitions: int | None) -> DataFrame:
    """Each layer with its remaining quantity and the time of the first debit whose ``taken`` reaches its upper bound.

    Sorted by (value, layers before debits, ledger order), the emptying debit is the next debit after the layer.
    """
    order = ["_v", "_kind", "moved_at", "movement_id", "leg_no"]
    found = next_payload(by_range(merged_positions(positions), [*KEY, *order], partitions), KEY, "_part", order, "_debit_at", "_emptied_by")
    return (found.filter(F.col("_kind") == 0)
            .select("movement_id", *KEY, "received_qty", "remaining_qty", "unit_cost",
                    F.col("moved_at").alias("received_at"),
                    F.when(F.col("remaining_qty") == 0, F.col("_emptied_by")).alias("consumed_at")))


def cost_layers(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS, partitions: int | None = None) -> DataFrame:
    """One layer per credit leg with what remains of it and when it was emptied.

    For ``partitions`` see :func:`ledgerlake.operators.scans.by_range`.
    """
    return _layers_with_emptying(ledger_positions(legs, chunk_seconds), partitions).select(*LAYER_COLUMNS)


def issue_costs(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS, partitions: int | None = None,
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """What every debit cost, by the oldest layers it used up.

    The units that a debit got are a stretch of its key's credits in the order of their receipt. Its cost is the value of
    all credits up to the end of the stretch, less the value up to its start. Both ends find their layer by a
    next-row lookup along the quantity axis. Units without a unit cost add none and are counted apart, as is the shortage.

    Only keys with more than ``rows_per_task`` legs are cut, by ``chunk_seconds`` and ``partitions``. Legs without a time have
    no place in the ledger and are left out.
    """
    return by_key_size(legs.dropna(subset=[*KEY, "moved_at"]), KEY,
                       lambda rows, whole: _issue_costs(rows, None if whole else chunk_seconds, partitions), rows_per_task)


def _issue_costs(legs: DataFrame, chunk_seconds: int | None, partitions: int | None) -> DataFrame:
    """Costs of the debits in ``legs``; without ``chunk_seconds`` each key is scanned whole."""
    whole = chunk_seconds is None
    credit, value = F.col("delta") > 0, "decimal(30,8)"
    unit_cost = F.coalesce(F.col("unit_cost"), F.lit(0).cast(QTY))
    no_cost = F.when(F.col("unit_cost").isNull(), F.col("delta")).otherwise(F.lit(0)).cast(QTY)
    valued = keyed_running_sums(
        legs if whole else with_chunk(legs, chunk_seconds), KEY, None if whole else "_chunk", [F.col("moved_at"), F.col("movement_id"), F.col("leg_no")],
        {"_value": F.when(credit, (F.col("delta") * unit_cost).cast(value)).otherwise(F.lit(0).cast(value)),
         "_uncosted": F.when(credit, no_cost).otherwise(F.lit(0).cast(QTY))}).drop("_chunk")
    positions = _whole_positions(valued) if whole else ledger_positions(valued, chunk_seconds)
    layer = F.when(credit, F.struct(
        (F.col("cum_in") - to_units(F.col("delta"))).alias("prior"), unit_cost.alias("unit_cost"), F.col("unit_cost").isNull().alias("no_cost"),
        (F.col("_value").cast(value) - (F.col("delta") * unit_cost).cast(value)).cast(value).alias("value"),
        (F.col("_uncosted") - no_cost).cast("decimal(28,4)").alias("uncosted")))
    end = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).alias("sign"))
    ends = (F.when(credit, F.array(end(F.col("cum_in"), 0)))
            .when(F.col("got") > 0, F.array(end(F.col("taken"), 1), end(F.col("taken") - F.col("got"), -1)))
            .otherwise(F.array(end(F.lit(0).cast("bigint"), 0))))
    points = positions.select(*KEY, "movement_id", "movement_type", "moved_at", "delta", "got", layer.alias("_layer"),
                              F.inline(ends)).withColumn("_kind", F.when(credit, 1).otherwise(0))
    order = ["at", "_kind", "movement_id", "sign"]
    ranged = points if whole else by_range(points, [*KEY, *order], partitions)
    found = next_payload(ranged, KEY, None if whole else "_part", order, "_layer", "_at").where("_kind = 0")
    part = from_units(F.col("at") - F.col("_at.prior"))
    upto = F.col("_at.value") + (part * F.col("_at.unit_cost")).cast(value)
    uncosted = F.col("_at.uncosted") + F.when(F.col("_at.no_cost"), part).otherwise(F.lit(0))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("sign") > 0, c).when(F.col("sign") < 0, -c)), F.lit(0))
    quantity = -F.col("delta")
    return found.groupBy("movement_id", *KEY, "movement_type", "moved_at", "delta", "got").agg(
        total(upto.cast(value)).cast("decimal(38,8)").alias("cost"), total(uncosted.cast("decimal(28,4)")).cast(QTY).alias("uncosted_qty")).select(
        "movement_id", *KEY, "movement_type", quantity.cast(QTY).alias("quantity"), "cost", "uncosted_qty",
        (quantity - from_units(F.col("got"))).cast(QTY).alias("shortage_qty"), F.col("moved_at").alias("created_at"))
