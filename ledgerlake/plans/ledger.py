"""Ledger jobs: validation, legs, balances, upserts, cost layers and valuation.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
maintain tables write them as new versions under the shared output folder and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import layers as layer_ops
from ledgerlake.operators import ledger as ops
from ledgerlake.operators import replenishment, valuation
from ledgerlake.plans.inputs import current_movements
from ledgerlake.plans.settings import DEFAULT, Settings
from ledgerlake.session import checkpoint_root, run_folder
from ledgerlake.sources.files import append_new, write_version
from ledgerlake.sources.tables import read_table


def validated_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current movements with ``valid`` and ``reject_reason``."""
    return ops.validate_movements(current_movements(spark, data_dir), read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "warehouses"))


def valid_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_movements(spark, data_dir).filter(F.col("valid")).drop("valid", "reject_reason")


def ledger_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of every valid current movement (with ``movement_type``)."""
    return ops.movement_legs(valid_movements(spark, data_dir))


def validate_movements(spark: SparkSession, data_dir: str, strict: bool = False,
                       out_dir: str | None = None) -> DataFrame:
    """Validate every current movement; quarantine the rejected ones with their reason.

    Writes ``validation`` (every movement with ``valid`` and ``reject_reason``) and from it ``quarantine`` (the
    rejected ones), and returns movement_id, valid and reason as stored. In strict mode the first
    rejected movement raises instead, before anything is written.
    """
    out_dir = out_dir or run_folder(spark, "validate_movements")
    checked = validated_movements(spark, data_dir)
    if strict:
        ops.split_valid(checked, strict)
    checked = spark.read.parquet(write_version(checked, f"{out_dir}/validation"))
    _, rejected = ops.split_valid(checked)
    write_version(rejected, f"{out_dir}/quarantine")
    return checked.select("movement_id", "valid", F.col("reject_reason").alias("reason"))


def legs_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legs_of_type(ledger_legs(spark, data_dir), "IN")


def legs_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legs_of_type(ledger_legs(spark, data_dir), "OUT")


def legs_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legs_of_type(ledger_legs(spark, data_dir), "TRANSFER")


def legs_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legs_of_type(ledger_legs(spark, data_dir), "ADJUSTMENT")


def stock_balances_create(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.balances_create(ledger_legs(spark, data_dir))


def stock_balances_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.balances_skip(ledger_legs(spark, data_dir))


def stock_balances_as_of(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return ops.balances_as_of(ledger_legs(spark, data_dir), settings.balances_as_of)


def post_movements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, quarantine rejects, and fold valid movements into balances (trigger rule).

    Writes ``quarantine`` (rejected movements with reason) and ``stock``
    (the balances) as new versions and returns the stored balances.
    """
    out_dir = out_dir or run_folder(spark, "post_movements")
    # Stored once, as the quarantine and the balances both need the validated rows.
    checked = spark.read.parquet(write_version(validated_movements(spark, data_dir), f"{out_dir}/validated"))
    valid, rejected = ops.split_valid(checked)
    write_version(rejected, f"{out_dir}/quarantine")
    path = write_version(ops.balances_skip(ops.movement_legs(valid)), f"{out_dir}/stock")
    return spark.read.parquet(path)


def stock_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all valid movements as one batch onto the latest stock snapshot; store a new version."""
    out_dir = out_dir or run_folder(spark, "stock_upsert")
    snapshot = ops.latest_snapshot(read_table(spark, data_dir, "stock_levels"))
    updated = ops.apply_movements(snapshot, ledger_legs(spark, data_dir))
    return spark.read.parquet(write_version(updated, f"{out_dir}/stock"))


def record_movements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record valid receipts and issues; update stock (negatives allowed) and open a layer per receipt.

    Movements are appended to those recorded earlier in ``out_dir``, each once. Stock and layers follow from
    all of them, so a run that broke off after the append is made good by the next.
    """
    out_dir = out_dir or run_folder(spark, "record_movements")
    recorded = append_new(ops.record_movements(valid_movements(spark, data_dir)), f"{out_dir}/movements", ["movement_id"])
    legs = ops.recorded_legs(recorded)
    write_version(ops.balances_create(legs), f"{out_dir}/stock")
    write_version(layer_ops.cost_layers(legs), f"{out_dir}/layers")
    return recorded


def transfer_expansion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each valid transfer as an issue and a receipt, both written in one write."""
    out_dir = out_dir or run_folder(spark, "transfer_expansion")
    return spark.read.parquet(write_version(ops.transfer_expansion(valid_movements(spark, data_dir)),
                                            f"{out_dir}/movements"))


def cost_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipt cost layers built from the ledger, written as the layer table."""
    out_dir = out_dir or run_folder(spark, "cost_layers")
    return spark.read.parquet(write_version(layer_ops.cost_layers(ledger_legs(spark, data_dir)),
                                            f"{out_dir}/layers"))


def issue_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of goods of every issue, by the oldest receipts it used up."""
    return layer_ops.issue_costs(ledger_legs(spark, data_dir))


def reorder_check(spark: SparkSession, data_dir: str, warehouse_id: int | None = None) -> DataFrame:
    return replenishment.reorder_check(read_table(spark, data_dir, "products"),
                                       read_table(spark, data_dir, "stock_levels"), warehouse_id)


def _stock_and_receipts(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "stock_levels"), read_table(spark, data_dir, "receipt_batches")


def valuation_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_fifo(*_stock_and_receipts(spark, data_dir))


def valuation_lifo(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_lifo(*_stock_and_receipts(spark, data_dir))


def valuation_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_avg(*_stock_and_receipts(spark, data_dir))


def valuation_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_weighted_avg(*_stock_and_receipts(spark, data_dir))


def stock_valuation(spark: SparkSession, data_dir: str, methods=valuation.METHODS) -> DataFrame:
    """Every stock row under each method; method names are checked before any data is read."""
    for m in methods:
        valuation.check_method(m)
    return valuation.stock_valuation(*_stock_and_receipts(spark, data_dir), methods)


def valuation_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIFO value of ledger balances against layers rebuilt from the same movements.

    The legs feed both the balances and the layers, so they are checkpointed
    once to the shared folder instead of being derived twice.
    """
    checkpoint_root(spark)
    legs = ledger_legs(spark, data_dir).checkpoint()
    return valuation.valuation_from_ledger(ops.balances_create(legs), layer_ops.cost_layers(legs))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the stored snapshot and the ledger balance disagree."""
    stored = ops.latest_snapshot(read_table(spark, data_dir, "stock_levels"))
    return ops.reconcile(stored, ops.balances_create(ledger_legs(spark, data_dir)))
