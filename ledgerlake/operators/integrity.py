"""Integrity checks of the relational schema, applied to whole tables.

The relational database enforces these rules one written row at a time;
here each rule family is one scan per table, and violations come back as
rows ``(table_name, rule, row_key)`` where ``row_key`` is the offending row's
first column as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Required (NOT NULL) columns of the relational schema, per table.
NOT_NULL = {
    "warehouses": ["code", "name", "is_active"],
    "categories": ["name"],
    "suppliers": ["name"],
    "products": ["sku", "name"],
    "stock_levels": ["product_id", "warehouse_id", "quantity", "reserved_quantity"],
    "stock_movements": ["product_id", "quantity", "movement_type"],
    "purchase_orders": ["po_number", "status", "order_date"],
    "purchase_order_lines": ["purchase_order_id", "product_id", "quantity"],
    "sales_orders": ["so_number", "status", "order_date"],
    "sales_order_lines": ["sales_order_id", "product_id", "quantity"],
}

# Largest allowed text length (in characters) of VARCHAR columns, per table.
MAX_LENGTH = {
    "warehouses": {"code": 50, "name": 255},
    "categories": {"name": 200},
    "suppliers": {"code": 50, "name": 255, "contact_name": 255, "contact_phone": 50, "contact_email": 255},
    "products": {"sku": 100, "name": 500, "unit": 50},
    "stock_movements": {"movement_reference": 100, "movement_type": 20, "related_table": 50, "created_by": 255},
    "purchase_orders": {"po_number": 100, "status": 30, "created_by": 255},
    "sales_orders": {"so_number": 100, "customer_name": 255, "status": 30, "created_by": 255},
}

# CHECK constraints: rule text and the SQL condition that must not be false.
CHECKS = {
    "products": [("purchase_price >= 0", "purchase_price >= 0"),
                 ("retail_price >= 0", "retail_price >= 0")],
    "stock_movements": [("quantity > 0", "quantity > 0"),
                        ("movement_type domain", "movement_type IN ('IN', 'OUT', 'TRANSFER', 'ADJUSTMENT')")],
    "purchase_orders": [("status domain", "status IN ('DRAFT', 'PENDING', 'RECEIVED', 'CANCELLED')")],
    "purchase_order_lines": [("quantity > 0", "quantity > 0"), ("unit_price >= 0", "unit_price >= 0")],
    "sales_orders": [("status domain", "status IN ('DRAFT', 'CONFIRMED', 'SHIPPED', 'CANCELLED')")],
    "sales_order_lines": [("quantity > 0", "quantity > 0"), ("unit_price >= 0", "unit_price >= 0")],
}

# Unique keys beyond each table's first column.
UNIQUE_KEYS = {
    "warehouses": [["code"]],
    "suppliers": [["code"]],
    "products": [["sku"]],
    "stock_levels": [["product_id", "warehouse_id"]],
    "purchase_orders": [["po_number"]],
    "sales_orders": [["so_number"]],
}

# Foreign keys: (child table, child column, parent table, parent id column).
FOREIGN_KEYS = [
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("stock_levels", "product_id", "products", "product_id"),
    ("stock_movements", "product_id", "products", "product_id"),
    ("purchase_order_lines", "product_id", "products", "product_id"),
    ("sales_order_lines", "product_id", "products", "product_id"),
    ("stock_levels", "warehouse_id", "warehouses", "warehouse_id"),
    ("stock_movements", "from_warehouse_id", "warehouses", "warehouse_id"),
    ("stock_movements", "to_warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("sales_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_order_lines", "purchase_order_id", "purchase_orders", "purchase_order_id"),
    ("sales_order_lines", "sales_order_id", "sales_orders", "sales_order_id"),
]

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _exploded_rules(table: str, df: DataFrame, failures: list) -> DataFrame:
    """One row per (row, failed rule), from a list of ``when(failed, rule)`` columns, in one scan."""
    key = df.columns[0]
    return (df.select(F.col(key).cast("string").alias("row_key"),
                      F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "row_key"))


def _missing_or_long(table: str) -> list[Column]:
    return ([F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, [])]
            + [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in MAX_LENGTH.get(table, {}).items()])


def _broken_checks(table: str) -> list[Column]:
    """An unknown result passes a check."""
    return [F.when(F.expr(cond).eqNullSafe(F.lit(False)), F.lit(name)) for name, cond in CHECKS.get(table, [])]


def _row_failures(tables: dict[str, DataFrame], *families) -> DataFrame:
    """Failed rules, once per (table, rule, row key), from one scan of each table."""
    rules = {table: [rule for family in families for rule in family(table)] for table in tables}
    return _union([_exploded_rules(t, df, rules[t]) for t, df in tables.items() if rules[t]]).distinct()


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required values and over-long text, once per (table, rule, row key)."""
    return _row_failures(tables, _missing_or_long)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows for which a CHECK is false, once per (table, rule, row key)."""
    return _row_failures(tables, _broken_checks)


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows; rows with a null key column never collide.

    Every (table, key) pair is brought to text form and counted in one
    aggregate, so the whole check is a single shuffle with map-side combining.
    """
    parts = []
    for table, df in tables.items():
        for cols in [[df.columns[0]]] + UNIQUE_KEYS.get(table, []):
            parts.append(df.dropna(subset=cols).select(F.lit(table).alias("table_name"),
                                                       F.lit(",".join(cols)).alias("key_columns"),
                                                       _key_text(cols).alias("key_value")))
    return (_union(parts).groupBy("table_name", "key_columns", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row, once per (table, column, row key).

    References are first reduced to their distinct values per (table,
    column), so a value used by a third of all rows is one row before any
    join; only the dangling values are then matched back to the child rows.
    """
    known = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]
    refs = []
    for child in dict.fromkeys(k[0] for k in known):
        # All references of a table come from one scan of it.
        each = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("_parent_table"), F.col(column).alias("ref_value"))
                         for table, column, parent, _ in known if table == child])
        refs.append(tables[child].select(F.lit(child).alias("table_name"), F.col(tables[child].columns[0]).cast("string").alias("row_key"), F.inline(each)))
    rows = _union(refs).where("ref_value is not null")
    parents = _union([tables[parent].select(F.lit(parent).alias("_parent_table"), F.col(parent_id).alias("ref_value"))
                      for parent, parent_id in dict.fromkeys(k[2:] for k in known)]).distinct()
    missing = rows.select("table_name", "column_name", "_parent_table", "ref_value").distinct().join(
        parents, ["_parent_table", "ref_value"], "left_anti").select("table_name", "column_name", "ref_value")
    return (rows.join(missing, ["table_name", "column_name", "ref_value"], "left_semi")
            .groupBy("table_name", "column_name", "row_key").agg(F.min("ref_value").alias("ref_value")))


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All four rule families in one report: (check_kind, table_name, rule, row_key), each once."""
    kind = F.when(F.col("rule").rlike("^(not_null|length):"), "required").otherwise("constraint")
    rows = _row_failures(tables, _missing_or_long, _broken_checks).select(kind.alias("check_kind"), *VIOLATION_COLUMNS)
    unique = check_unique(tables).select(F.lit("unique").alias("check_kind"), "table_name",
                                         F.col("key_columns").alias("rule"), F.col("key_value").alias("row_key"))
    foreign = check_foreign_keys(tables).select(F.lit("foreign_key").alias("check_kind"), "table_name",
                                                F.col("column_name").alias("rule"), "row_key")
    return rows.unionByName(unique).unionByName(foreign)


def delete_cascade(child: DataFrame, deleted_parents: DataFrame, fk: str, parent_id: str) -> DataFrame:
    """Child rows that survive deleting ``deleted_parents`` (rows pointing to them go too)."""
    gone = deleted_parents.select(F.col(parent_id).alias("_gone")).distinct()
    return child.join(gone, F.col(fk) == F.col("_gone"), "left_anti")


def delete_set_null(child: DataFrame, deleted_parents: DataFrame, fk: str, parent_id: str) -> DataFrame:
    """Child rows with references to deleted parents set to null; other references unchanged."""
    gone = deleted_parents.select(F.col(parent_id).alias("_gone")).distinct()
    return (child.join(gone, F.col(fk) == F.col("_gone"), "left")
            .withColumn(fk, F.when(F.col("_gone").isNull(), F.col(fk)))
            .drop("_gone"))


def delete_restrict(requested: DataFrame, referencing: dict[str, DataFrame], key: str = "product_id") -> DataFrame:
    """Requested parents that referencing tables still use: (key, blocking_table, ref_rows)."""
    wanted = requested.select(key).distinct()
    parts = []
    for table, df in referencing.items():
        refs = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("ref_rows"))
        parts.append(refs.join(wanted, key, "left_semi")
                     .select(key, F.lit(table).alias("blocking_table"), "ref_rows"))
    return _union(parts)
