"""Change capture and audit trails.

Row triggers log every write; here two snapshots of a keyed table are
compared, so the audit holds each key's net change between them. The audit
operators accept any ``changes`` frame, so a per-event change feed works as
well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import null_safe_row_equal, ts_lit
from ledgerlake.operators.scans import global_running_sum

# JSON rendering of row images: every column present (null as JSON null) and
# timestamps as ISO-8601 UTC text with microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def capture_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Classify each key's net change: INSERT, UPDATE or DELETE with old and new row images.

    Rows are compared null-safely (null equals null, NaN equals NaN); keys
    whose rows are equal give no row.
    """
    cols = before.columns
    old = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("old"))
    new = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("new"))
    return _classified(old.join(new, "_k", "full_outer"), cols, key)


def _classified(images: DataFrame, cols: list[str], key: str) -> DataFrame:
    same = null_safe_row_equal([F.col(f"old.{c}") for c in cols], [F.col(f"new.{c}") for c in cols])
    op = (F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE")
          .when(~same, "UPDATE"))
    return (images.withColumn("operation", op).filter(F.col("operation").isNotNull())
            .select("operation", F.col("_k").alias(key), "old", "new"))


def changes_between(history: DataFrame, key: str, version_col: str, start: Column, end: Column) -> DataFrame:
    """Net change of each key between the table's states as of two instants, in one pass over its versions.

    A state holds each key's latest version stamped before the instant, an unstamped version being the oldest.
    The result is that of :func:`capture_changes` on the two states.
    """
    stamp = F.col(version_col)

    def state(instant: Column) -> Column:
        seen = stamp.isNull() | (stamp < instant)
        # The stamp is wrapped because ``max_by`` passes over a bare null.
        return F.max_by(F.when(seen, F.struct(*history.columns)), F.when(seen, F.struct(stamp)))

    states = (history.filter(stamp.isNull() | (stamp < F.greatest(start, end)))
              .groupBy(F.col(key).alias("_k")).agg(state(start).alias("old"), state(end).alias("new")))
    return _classified(states, history.columns, key)


def row_json(c: Column) -> Column:
    return F.to_json(c, JSON_OPTIONS)


def audit_log(changes: DataFrame, table: str, key: str, user: str, as_of) -> DataFrame:
    """Audit rows in the relational audit table's form, with a JSON diff."""
    op = F.col("operation")
    diff = (F.when(op == "INSERT", row_json(F.struct(F.col("new").alias("new"))))
            .when(op == "DELETE", row_json(F.struct(F.col("old").alias("old"))))
            .otherwise(row_json(F.struct(F.col("old").alias("old"), F.col("new").alias("new")))))
    return changes.select(F.lit(table).alias("table_name"), "operation", F.col(key).alias("record_id"),
                          F.lit(user).alias("changed_by"), ts_lit(as_of).alias("changed_at"), diff.alias("diff"))


def audit_stock_changes(changes: DataFrame, table: str, key: str, as_of) -> DataFrame:
    """Audit rows in the costing schema's form: bare row images, old and new for updates."""
    op = F.col("operation")
    data = (F.when(op == "INSERT", row_json(F.col("new")))
            .when(op == "DELETE", row_json(F.col("old")))
            .otherwise(row_json(F.struct(F.col("old").alias("old"), F.col("new").alias("new")))))
    return changes.select(F.lit(table).alias("table_name"), "operation", F.col(key).alias("record_id"),
                          ts_lit(as_of).alias("changed_at"), F.lit(None).cast("string").alias("changed_by"),
                          data.alias("row_data"))


def audit_trail(entries: DataFrame, limit: int | None = None) -> DataFrame:
    """Entries newest first (ties by record id) with a stable 1-based position.

    With ``limit`` only the newest ``limit`` entries are listed (an ordered
    top-k, so nothing is sorted whole).
    """
    keyed = entries.withColumn("_t", F.unix_micros("changed_at"))
    if limit is not None:
        keyed = keyed.orderBy(F.col("_t").desc(), F.col("record_id").asc()).limit(limit)
    ranked = global_running_sum(keyed, [("_t", False), ("record_id", True)],
                                {"position": F.lit(1).cast("bigint")})
    return ranked.select("position", "table_name", "operation", "record_id", "changed_at")
