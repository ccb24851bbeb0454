"""Lookup helpers for joins against dimension tables.

No broadcast hint is forced here: Spark's planner broadcasts a lookup side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-decides from the measured size at run time, so a
dimension that grows with the data falls back to a shuffle join by itself.
Explicit broadcasts elsewhere are reserved for one-row aggregates and
per-bucket offset tables, whose size is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_lookup(df: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Distinct non-null ids of ``df`` renamed to ``flag`` (a membership flag after a left join)."""
    return df.select(F.col(id_col).alias(flag)).filter(F.col(flag).isNotNull()).distinct()
