"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movement types that count as outbound in the KPI summaries. They are compared
# with the lower-cased type, without trimming.
OUTBOUND_TYPES = ("out", "sale", "dispatch", "issued")

# Ledger movement types; matched exactly (case and spaces matter).
LEDGER_TYPES = ("IN", "OUT", "TRANSFER", "ADJUSTMENT")

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(ts: str | datetime) -> datetime:
    """A timezone-aware UTC instant from an ISO text or a datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: str | datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc(ts)).cast("timestamp")


def number_or_zero(c: str | Column) -> Column:
    """A double with null and NaN read as 0.0."""
    return F.nanvl(F.coalesce(col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def is_outbound(movement_type: str | Column = "movement_type") -> Column:
    """True when the lower-cased (untrimmed) type is an outbound type; false for null."""
    return F.coalesce(F.lower(col(movement_type)).isin(*OUTBOUND_TYPES), F.lit(False))


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` including the fraction (microsecond exact)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(float(MICROS_PER_DAY))


def safe_ratio(num: str | Column, den: str | Column, when: Column | None = None) -> Column:
    """``num / den`` where ``when`` holds (default: den > 0), else null."""
    cond = when if when is not None else col(den) > 0
    return F.when(cond, col(num).cast("double") / col(den).cast("double"))


def null_safe_row_equal(left: list[Column], right: list[Column]) -> Column:
    """True when two row images agree column by column, null equal to null and NaN to NaN."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
