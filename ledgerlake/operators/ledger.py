"""The stock ledger: validation, legs and balances per product and warehouse.

A movement becomes one or two signed *legs*, one per warehouse it touches:

* IN credits ``to_warehouse_id``;
* OUT debits ``from_warehouse_id``;
* TRANSFER debits the source, then credits the destination (they may be equal);
* ADJUSTMENT credits the destination when it is set, else debits the source.

A debit is leg 1 with ``delta = -quantity``; a credit is leg 2 with
``delta = +quantity``. *Ledger order* within a (product, warehouse) key is
``(moved_at, movement_id, leg_no)``, so a transfer's debit precedes its
credit.

Balances come in two flavours. ``create`` nets every leg. ``skip`` follows
the relational trigger, which updates an existing stock row on a debit and
so loses a debit on a key that has no row yet: a debit counts only after a
credit has counted on that key. Both are aggregates; the ``skip`` gate is a
two-level running count (see :mod:`ledgerlake.operators.scans`), so a hot
key is never scanned in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import LEDGER_TYPES, ts_lit
from ledgerlake.functions.joins import id_lookup

QTY = "decimal(18,4)"
KEY = ["product_id", "warehouse_id"]
# Width of the time chunks that split a key's ledger for two-level scans.
CHUNK_SECONDS = 3600


class MovementRejected(ValueError):
    """Raised in strict mode when a movement breaks a ledger rule."""


def validate_movements(movements: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reject_reason`` (the first failed rule, null when valid).

    Rules, in order: product present, product known, quantity positive, type
    exactly IN / OUT / TRANSFER / ADJUSTMENT, endpoints the type needs present,
    and every present endpoint a known warehouse.
    """
    prods = id_lookup(products, "product_id", "_known_product")
    whs = id_lookup(warehouses, "warehouse_id", "_known_wh")
    src = whs.withColumnRenamed("_known_wh", "_known_src")
    dst = whs.withColumnRenamed("_known_wh", "_known_dst")
    joined = (movements
              .join(prods, F.col("product_id") == F.col("_known_product"), "left")
              .join(src, F.col("from_warehouse_id") == F.col("_known_src"), "left")
              .join(dst, F.col("to_warehouse_id") == F.col("_known_dst"), "left"))
    t, frm, to = F.col("movement_type"), F.col("from_warehouse_id"), F.col("to_warehouse_id")
    missing_endpoint = (
        ((t == "IN") & to.isNull()) | ((t == "OUT") & frm.isNull())
        | ((t == "TRANSFER") & (frm.isNull() | to.isNull()))
        | ((t == "ADJUSTMENT") & frm.isNull() & to.isNull()))
    unknown_wh = ((frm.isNotNull() & F.col("_known_src").isNull())
                  | (to.isNotNull() & F.col("_known_dst").isNull()))
    reason = (F.when(F.col("product_id").isNull(), "null_product")
              .when(F.col("_known_product").isNull(), "unknown_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
              .when(t.isNull() | ~t.isin(*LEDGER_TYPES), "bad_type")
              .when(missing_endpoint, "missing_endpoint")
              .when(unknown_wh, "unknown_warehouse"))
    return (joined.withColumn("reject_reason", reason)
            .withColumn("valid", F.col("reject_reason").isNull())
            .drop("_known_product", "_known_src", "_known_dst"))


def split_valid(validated: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows (with ``reject_reason``).

    In strict mode the first rejected row raises :class:`MovementRejected`
    instead (checked with a single ``limit(1)`` probe).
    """
    rejected = validated.filter(~F.col("valid"))
    if strict:
        first = rejected.select("movement_id", "reject_reason").limit(1).collect()
        if first:
            raise MovementRejected(f"movement {first[0]['movement_id']} rejected: {first[0]['reject_reason']}")
    return validated.filter(F.col("valid")).drop("valid", "reject_reason"), rejected


def _leg(leg_no: int, warehouse: Column, sign: int) -> Column:
    q = F.col("quantity").cast(QTY)
    return F.struct(F.lit(leg_no).alias("leg_no"), warehouse.alias("warehouse_id"),
                    (q if sign > 0 else -q).cast(QTY).alias("delta"))


def movement_legs(valid: DataFrame) -> DataFrame:
    """One signed leg per warehouse a valid movement touches, in one generator step."""
    t, frm, to = F.col("movement_type"), F.col("from_warehouse_id"), F.col("to_warehouse_id")
    debit = F.when(t.isin("OUT", "TRANSFER") | ((t == "ADJUSTMENT") & to.isNull()), _leg(1, frm, -1))
    credit = F.when(t.isin("IN", "TRANSFER") | ((t == "ADJUSTMENT") & to.isNotNull()), _leg(2, to, 1))
    legs = F.filter(F.array(debit, credit), lambda x: x.isNotNull())
    return (valid.select("movement_id", "product_id", "movement_type", F.col("unit_cost").cast(QTY).alias("unit_cost"),
                         F.col("created_at").alias("moved_at"), F.explode(legs).alias("_leg"))
            .select("movement_id", F.col("_leg.leg_no").alias("leg_no"), "product_id",
                    F.col("_leg.warehouse_id").alias("warehouse_id"), F.col("_leg.delta").alias("delta"),
                    "unit_cost", "moved_at", "movement_type"))


LEG_COLUMNS = ["movement_id", "leg_no", "product_id", "warehouse_id", "delta", "unit_cost", "moved_at"]


def legs_of_type(legs: DataFrame, movement_type: str) -> DataFrame:
    return legs.filter(F.col("movement_type") == movement_type).select(*LEG_COLUMNS)


def with_chunk(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``_chunk``, the time bucket of ``moved_at``; it never decreases in ledger order."""
    return legs.withColumn("_chunk", F.floor(F.unix_seconds("moved_at") / F.lit(chunk_seconds)))


def _balances(legs: DataFrame) -> DataFrame:
    return (legs.groupBy(*KEY)
            .agg(F.sum("delta").cast(QTY).alias("quantity"), F.max("moved_at").alias("last_movement_at")))


def balances_create(legs: DataFrame) -> DataFrame:
    """Net every leg per key; order does not matter."""
    return _balances(legs)


def gate_skip(legs: DataFrame, known_keys: DataFrame | None = None) -> DataFrame:
    """Keep the legs the relational trigger counts.

    A credit always counts. A debit counts when a credit precedes it on its
    key in ledger order, or when its key is in ``known_keys`` (keys that
    already have a stock row).
    """
    is_credit = (F.col("delta") > 0) & (F.col("leg_no") == 2)
    place = F.struct("moved_at", "movement_id", "leg_no")
    keys = legs.where(is_credit).groupBy(*KEY).agg(F.min(place).alias("_first"))
    counted = is_credit | (place > F.col("_first"))
    if known_keys is not None:
        keys = keys.join(known_keys.select(*KEY).distinct().withColumn("_known", F.lit(True)), KEY, "full_outer")
        counted = counted | F.col("_known")
    # Debits on keys without an entry have nothing to count against.
    return legs.join(keys, KEY).where(counted).select(*legs.columns)


def balances_skip(legs: DataFrame) -> DataFrame:
    """Balances where a debit on a key with no stock row yet is lost."""
    return _balances(gate_skip(legs))


def balances_as_of(legs: DataFrame, as_of) -> DataFrame:
    """Net balances from legs that happened strictly before ``as_of``."""
    return _balances(legs.filter(F.col("moved_at") < ts_lit(as_of)))


def latest_snapshot(stock: DataFrame) -> DataFrame:
    """One stock row per key: the latest ``updated_at``, then the largest ``stock_id``."""
    from ledgerlake.operators.versions import latest_version
    return latest_version(stock, KEY, "updated_at", [F.col("stock_id").desc()])


def apply_movements(snapshot: DataFrame, legs: DataFrame) -> DataFrame:
    """Upsert a batch of legs onto a stock snapshot (one row per key).

    Snapshot keys take every leg; new keys appear only when a leg counts
    under the trigger rule, with zero reserve and thresholds. Untouched keys
    keep their values. ``last_movement_at`` is the latest of the stored value
    and the counted legs' times.
    """
    counted = gate_skip(legs, known_keys=snapshot)
    moved = (counted.groupBy(*KEY)
             .agg(F.sum("delta").alias("_delta"), F.max("moved_at").alias("_moved")))
    zero = F.lit(0).cast(QTY)
    snap = snapshot.select(*KEY, "quantity", "reserved_quantity", "reorder_point", "safety_stock",
                           "last_movement_at", F.lit(True).alias("_stored"))
    merged = snap.join(moved, KEY, "full_outer")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    return merged.select(
        *KEY,
        (F.coalesce(F.col("quantity"), zero) + F.coalesce(F.col("_delta"), zero)).cast(QTY).alias("quantity"),
        F.when(stored, F.col("reserved_quantity")).otherwise(zero).alias("reserved_quantity"),
        F.when(stored, F.col("reorder_point")).otherwise(zero).alias("reorder_point"),
        F.when(stored, F.col("safety_stock")).otherwise(zero).alias("safety_stock"),
        F.greatest(F.col("last_movement_at"), F.col("_moved")).alias("last_movement_at"),
    )


def record_movements(valid: DataFrame) -> DataFrame:
    """Single-warehouse receipts and issues in the costing ledger's form."""
    t = F.col("movement_type")
    return (valid.filter(t.isin("IN", "OUT"))
            .select("movement_id", "product_id",
                    F.when(t == "IN", F.col("to_warehouse_id")).otherwise(F.col("from_warehouse_id"))
                    .alias("warehouse_id"),
                    "movement_type", F.col("quantity").cast(QTY).alias("quantity"),
                    F.col("unit_cost").cast(QTY).alias("unit_cost"),
                    F.col("related_table").alias("reference_type"), F.col("related_id").alias("reference_id"),
                    F.col("reason").alias("notes"), "created_at"))


def recorded_legs(recorded: DataFrame) -> DataFrame:
    """Legs of recorded single-warehouse rows (IN credits, OUT debits)."""
    is_in = F.col("movement_type") == "IN"
    return recorded.select(
        "movement_id", F.when(is_in, 2).otherwise(1).alias("leg_no"), "product_id", "warehouse_id",
        F.when(is_in, F.col("quantity")).otherwise(-F.col("quantity")).cast(QTY).alias("delta"),
        "unit_cost", F.col("created_at").alias("moved_at"), "movement_type")


def transfer_expansion(valid: DataFrame) -> DataFrame:
    """Each valid transfer as an OUT from the source (seq 1) and an IN at the destination (seq 2).

    Both rows come from one generator over the same input row, so they are
    always produced, and written, together.
    """
    pair = F.array(
        F.struct(F.lit(1).alias("seq"), F.col("from_warehouse_id").alias("warehouse_id"), F.lit("OUT").alias("t")),
        F.struct(F.lit(2).alias("seq"), F.col("to_warehouse_id").alias("warehouse_id"), F.lit("IN").alias("t")))
    return (valid.filter(F.col("movement_type") == "TRANSFER")
            .select("movement_id", "product_id", F.col("quantity").cast(QTY).alias("quantity"),
                    F.col("unit_cost").cast(QTY).alias("unit_cost"), "created_at", F.inline(pair))
            .select("movement_id", "seq", "product_id", "warehouse_id", F.col("t").alias("movement_type"),
                    "quantity", "unit_cost", "created_at"))


def reconcile(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys where the stored quantity and the ledger balance differ (a missing side reads as 0)."""
    s = stored.select(*KEY, F.col("quantity").alias("stored_qty"))
    l_ = ledger.select(*KEY, F.col("quantity").alias("ledger_qty"))
    zero = F.lit(0).cast(QTY)
    diff = (F.coalesce("stored_qty", zero) - F.coalesce("ledger_qty", zero)).cast("decimal(19,4)")
    return (s.join(l_, KEY, "full_outer")
            .select(*KEY, "stored_qty", "ledger_qty", diff.alias("difference"))
            .filter(F.col("difference") != 0))
