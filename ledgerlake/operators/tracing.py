"""Tracing issued units back to the receipt that brought them in.

Every debit takes a stretch of its key's credits in the order of their receipt, so laying the debits over the credits
tells which units of which credit each debit took. A transfer's credit holds the units of its own debit, in the same
order. Its units are therefore looked up in what that debit took, and so on until a receipt or an upward adjustment is
reached.

Each pass replaces the transfers that pieces refer to by the pieces of those transfers. As these were looked up as far back
themselves, the distance covered doubles with every pass, and a unit that was moved a thousand times needs ten passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.layers import from_units, ledger_positions, to_units
from ledgerlake.operators.ledger import CHUNK_SECONDS, KEY, QTY
from ledgerlake.operators.scans import common_stretches
from ledgerlake.session import run_folder
from ledgerlake.sources.files import write_version

# A piece is the stretch lo to hi of a debit's units. Its units come from the receipt origin_id, or are the units from
# source_lo on of the transfer source_id, or have neither: then their origin is unknown.
PIECE = ["debit_id", "is_transfer", "product_id", "lo", "hi", "origin_id", "source_id", "source_lo"]


def taken_pieces(positions: DataFrame, partitions: int | None = None) -> DataFrame:
    """What each debit took from which credit, and what it was short of."""
    quantity = to_units(F.abs("delta"))
    transfer = F.col("movement_type") == "TRANSFER"
    credits = positions.where("delta > 0").select(
        *KEY, (F.col("cum_in") - quantity).alias("lo"), F.col("cum_in").alias("hi"), "movement_id", transfer.alias("is_transfer"))
    debits = positions.where("delta < 0")
    served = debits.where("got > 0").select(
        *KEY, (F.col("taken") - F.col("got")).alias("lo"), F.col("taken").alias("hi"), "movement_id", transfer.alias("is_transfer"))
    from_transfer = F.col("r.is_transfer")
    found = common_stretches(served, credits, KEY, partitions).select(
        F.col("l.movement_id").alias("debit_id"), F.col("l.is_transfer").alias("is_transfer"), "product_id",
        (F.col("lo") - F.col("l.lo")).alias("lo"), (F.col("hi") - F.col("l.lo")).alias("hi"),
        F.when(~from_transfer, F.col("r.movement_id")).alias("origin_id"), F.when(from_transfer, F.col("r.movement_id")).alias("source_id"),
        F.when(from_transfer, F.col("lo") - F.col("r.lo")).alias("source_lo"))
    short = debits.where(F.col("got") < quantity).select(
        F.col("movement_id").alias("debit_id"), transfer.alias("is_transfer"), "product_id", F.col("got").alias("lo"), quantity.alias("hi"))
    return found.unionByName(short, allowMissingColumns=True).select(*PIECE)


def look_up_transfers(pieces: DataFrame, partitions: int | None = None) -> DataFrame:
    """The pieces with every transfer they refer to replaced by that transfer's own pieces."""
    open_pieces = pieces.where("source_id is not null").select(
        F.col("source_id").alias("transfer_id"), F.col("source_lo").alias("lo"), (F.col("source_lo") + F.col("hi") - F.col("lo")).alias("hi"),
        "debit_id", "is_transfer", "product_id", F.col("lo").alias("at"))
    transfers = pieces.where("is_transfer").select(F.col("debit_id").alias("transfer_id"), "lo", "hi", "origin_id", "source_id", "source_lo")
    at = F.col("l.at") + F.col("lo") - F.col("l.lo")
    found = common_stretches(open_pieces, transfers, ["transfer_id"], partitions).select(
        "l.debit_id", "l.is_transfer", "l.product_id", at.alias("lo"), (at + F.col("hi") - F.col("lo")).alias("hi"),
        "r.origin_id", "r.source_id", (F.col("r.source_lo") + F.col("lo") - F.col("r.lo")).alias("source_lo"))
    return pieces.where("source_id is null").unionByName(found)


def receipt_trace(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS, partitions: int | None = None) -> DataFrame:
    """Per issue, how many of its units came from which receipt or upward adjustment.

    Units without a known origin, because stock was short when they were issued or moved, have a null ``origin_id``. Every
    pass is stored in the shared folder.
    """
    spark = legs.sparkSession
    folder = run_folder(spark, "receipt_trace")
    positions = spark.read.parquet(write_version(ledger_positions(legs, chunk_seconds), f"{folder}/positions"))
    pieces = spark.read.parquet(write_version(taken_pieces(positions, partitions), f"{folder}/pieces"))
    while not pieces.where("source_id is not null").isEmpty():
        pieces = spark.read.parquet(write_version(look_up_transfers(pieces, partitions), f"{folder}/pieces"))
    return pieces.where("not is_transfer").groupBy(F.col("debit_id").alias("issue_id"), "origin_id", "product_id").agg(
        from_units(F.sum(F.col("hi") - F.col("lo"))).cast(QTY).alias("quantity"))
