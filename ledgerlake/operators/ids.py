"""Surrogate keys and positions in a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.scans import global_running_sum


def assign_ids(df: DataFrame, order: list[tuple[str, bool]], start: int = 1, out: str = "new_id",
               partitions: int | None = None) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` following ``order`` across the whole table.

    ``order`` is a list of (column, ascending) ending in a unique column. The
    position is a distributed running count, so the ids do not depend on how
    the input is partitioned.
    """
    counted = global_running_sum(df, order, {"_pos": F.lit(1).cast("bigint")}, partitions)
    return counted.withColumn(out, F.col("_pos") + F.lit(start - 1).cast("bigint")).drop("_pos")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table (repeats included), one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
