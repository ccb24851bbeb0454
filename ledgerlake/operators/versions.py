"""Keeping the current version of repeatedly delivered rows.

Feeds deliver the same record more than once: unchanged repeats and corrected
versions with a later version stamp. The current version of a key is the row
with the greatest stamp, a null stamp being the oldest. Rows equal in key and
stamp are copies, so any one of them may stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], version_col: str,
                   extra_order: list | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version_col`` (nulls oldest).

    Written as ``row_number() = 1`` so Spark plans a group limit on the map
    side before the shuffle on the key: repeats within an input split are
    dropped before they cross the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version_col).desc_nulls_last()] + list(extra_order or [])
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_movements(movements: DataFrame) -> DataFrame:
    """The current version of every movement (greatest ``modified_date``)."""
    return latest_version(movements, "movement_id", "modified_date")


def current_inventory(inventory: DataFrame) -> DataFrame:
    """The current version of every inventory row (greatest ``last_updated``)."""
    return latest_version(inventory, "inventory_id", "last_updated")


def state_as_of(df: DataFrame, key: str, version_col: str, instant) -> DataFrame:
    """The table as it stood just before ``instant``.

    Among the rows of each key stamped before ``instant`` (or not stamped at
    all), the latest one stands.
    """
    kept = df.filter(F.col(version_col).isNull() | (F.col(version_col) < instant))
    return latest_version(kept, key, version_col)
