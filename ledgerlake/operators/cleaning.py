"""Cleaning raw inventory and movement rows.

Cleaning is lenient: unreadable numbers become zero, unreadable times become
null, and only rows that cannot be attributed to a product are dropped.
Negative quantities and repeated deliveries are kept; later steps decide what
they mean.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.columns import OUTBOUND_TYPES, number_or_zero

log = logging.getLogger(__name__)

INVENTORY_REQUIRED = ("product_id", "site_id", "quantity", "last_updated", "unit_cost")
MOVEMENT_TIME_FALLBACKS = ("timestamp", "date", "movement_date")


def normalize_columns(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Trim and lower-case column names; add absent expected columns with defaults.

    ``defaults`` maps an expected column to its default (default:
    ``quantity`` 0 and ``unit_cost`` 0.0). A column that exists keeps its
    values, nulls included. Two columns whose names become equal raise an error.
    """
    defaults = {"quantity": 0, "unit_cost": 0.0} if defaults is None else defaults
    seen: dict[str, str] = {}
    for name in df.columns:
        plain = name.strip().lower()
        if plain in seen:
            raise ValueError(f"columns {seen[plain]!r} and {name!r} are both named {plain!r}; rename or drop one")
        seen[plain] = name
    out = df.toDF(*seen)
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in seen}
    return out.withColumns(missing) if missing else out


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Quantity and unit cost become 0.0 when null, NaN or unreadable; no row is dropped."""
    absent = [c for c in INVENTORY_REQUIRED if c not in inventory.columns]
    if absent:
        log.warning("inventory lacks expected columns: %s", ", ".join(absent))
    fixes = {}
    for c in ("quantity", "unit_cost"):
        src = F.col(c) if c in inventory.columns else F.lit(None)
        fixes[c] = number_or_zero(src.try_cast("double"))
    if "last_updated" in inventory.columns:
        fixes["last_updated"] = F.col("last_updated").try_cast("timestamp")
    return inventory.withColumns(fixes)


def clean_movements(movements: DataFrame) -> DataFrame:
    """Drop rows without a product; a null quantity becomes 0. Everything else stays as delivered."""
    return (movements.filter(F.col("product_id").isNotNull())
                     .withColumn("quantity", F.coalesce(F.col("quantity"), F.lit(0).cast(
                         movements.schema["quantity"].dataType))))


def resolve_event_time(movements: DataFrame, time_col: str | None = "modified_date") -> DataFrame:
    """Choose the time column, keep rows with a product and a readable time, add the UTC date.

    The configured column wins; without it the first of ``timestamp``,
    ``date`` and ``movement_date`` present is used.
    """
    cols = movements.columns
    chosen = time_col if time_col in cols else next((c for c in MOVEMENT_TIME_FALLBACKS if c in cols), None)
    if chosen is None:
        raise ValueError("movements carry no usable time column")
    event_time = F.col(chosen).try_cast("timestamp")
    return (movements.withColumn("event_time", event_time)
                     .filter(F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
                     .withColumn("event_date", F.to_date("event_time")))


def outbound_movements(movements: DataFrame) -> DataFrame:
    """Movements whose lower-cased (not trimmed) type is out, sale, dispatch or issued."""
    return movements.filter(F.lower(F.col("movement_type")).isin(*OUTBOUND_TYPES))


def conform_table(df: DataFrame, spec: StructType, defaults: dict | None = None) -> DataFrame:
    """Bring a table to ``spec``: its columns in order, cast to the declared types.

    Columns outside the spec are dropped. A spec column absent from the input
    is filled with its default (``defaults`` maps a name to a literal or a
    Column; null when none is given); a present column keeps its values, so an
    explicit null is never replaced by a default.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in spec.fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            d = defaults.get(field.name)
            value = d if hasattr(d, "alias") else F.lit(d)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
