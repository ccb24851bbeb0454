"""Reference SQL (DuckDB dialect) for the governance jobs, over the tables registered as views.

The per-table rule statements are spelled out from the rule tables in
:mod:`ledgerlake.operators.integrity`; DuckDB evaluates them independently.
"""

from ledgerlake.operators.integrity import CHECKS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, UNIQUE_KEYS
from ledgerlake.plans.kpis_sql import CURRENT_MOVEMENTS
from ledgerlake.schemas import TABLE_DDL, TABLES


def _first_column(table: str) -> str:
    return TABLE_DDL[table].split(" ", 1)[0]


_REQUIRED_PARTS = (
    [f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST({_first_column(t)} AS VARCHAR) AS row_key "
     f"FROM {t} WHERE {c} IS NULL" for t, cols in NOT_NULL.items() for c in cols]
    + [f"SELECT '{t}', 'length:{c}', CAST({_first_column(t)} AS VARCHAR) FROM {t} WHERE length({c}) > {n}"
       for t, cols in MAX_LENGTH.items() for c, n in cols.items()])
CHECK_REQUIRED_SQL = "\nUNION\n".join(_REQUIRED_PARTS)

CHECK_CONSTRAINTS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS rule, CAST({_first_column(t)} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE ({cond}) = false"
    for t, rules in CHECKS.items() for name, cond in rules)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t in TABLES for cols in [[_first_column(t)]] + UNIQUE_KEYS.get(t, []))

CHECK_FOREIGN_KEYS_SQL = "SELECT table_name, column_name, row_key, min(ref_value) AS ref_value FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{child}' AS table_name, '{col}' AS column_name, CAST({_first_column(child)} AS VARCHAR) AS row_key, "
        f"{col} AS ref_value FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pid} FROM {parent})"
        for child, col, parent, pid in FOREIGN_KEYS) + \
    "\n) GROUP BY table_name, column_name, row_key"

INTEGRITY_AUDIT_SQL = (
    "SELECT 'required' AS check_kind, table_name, rule, row_key FROM (" + CHECK_REQUIRED_SQL + ")\nUNION\n"
    "SELECT 'constraint', table_name, rule, row_key FROM (" + CHECK_CONSTRAINTS_SQL + ")\nUNION\n"
    "SELECT 'unique', table_name, key_columns, key_value FROM (" + CHECK_UNIQUE_SQL + ")\nUNION\n"
    "SELECT 'foreign_key', table_name, column_name, row_key FROM (" + CHECK_FOREIGN_KEYS_SQL + ")")

DELETE_CASCADE_SQL = """
SELECT * FROM purchase_order_lines
WHERE purchase_order_id IS NULL
   OR purchase_order_id NOT IN (SELECT purchase_order_id FROM purchase_orders WHERE status = 'CANCELLED')"""

DELETE_SET_NULL_SQL = """
SELECT product_id,
       CASE WHEN supplier_id IN (SELECT supplier_id FROM suppliers WHERE is_active = false) THEN NULL
            ELSE supplier_id END AS supplier_id
FROM products"""

DELETE_RESTRICT_SQL = "\nUNION ALL\n".join(
    f"SELECT product_id, '{t}' AS blocking_table, count(*) AS ref_rows FROM {t} "
    f"WHERE product_id IN (SELECT product_id FROM products WHERE is_active = false) GROUP BY product_id"
    for t in ("stock_movements", "purchase_order_lines", "sales_order_lines"))

ASSIGN_IDS_SQL = "WITH " + CURRENT_MOVEMENTS + """
SELECT movement_id, row_number() OVER (ORDER BY created_at, movement_id) AS new_id FROM cur_mov"""

CATEGORY_TREE_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, depth, path, visited) AS (
  SELECT category_id, parent_category_id, 0, CAST(category_id AS VARCHAR), [category_id] FROM categories
  UNION ALL
  SELECT w.category_id, c.parent_category_id, w.depth + 1, CAST(c.category_id AS VARCHAR) || '/' || w.path,
         list_append(w.visited, c.category_id)
  FROM walk w JOIN categories c ON c.category_id = w.cur
  WHERE NOT list_contains(w.visited, c.category_id))
SELECT c.category_id, r.root_id, r.depth, r.path
FROM categories c LEFT JOIN (
  SELECT category_id, visited[-1] AS root_id, depth::INTEGER AS depth, path FROM walk WHERE cur IS NULL) r
  USING (category_id)"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)

_INVENTORY_CHANGES = """
WITH before AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC NULLS LAST) AS rn
    FROM site_inventory WHERE last_updated IS NULL OR last_updated < TIMESTAMPTZ '2025-07-01 00:00:00+00')
  WHERE rn = 1),
after AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC NULLS LAST) AS rn
    FROM site_inventory WHERE last_updated IS NULL OR last_updated < TIMESTAMPTZ '2026-01-01 00:00:00+00')
  WHERE rn = 1),
changes AS (
  SELECT coalesce(a.inventory_id, b.inventory_id) AS record_id,
         CASE WHEN b.inventory_id IS NULL THEN 'INSERT' WHEN a.inventory_id IS NULL THEN 'DELETE'
              WHEN a.product_id IS DISTINCT FROM b.product_id OR a.site_id IS DISTINCT FROM b.site_id
                OR a.quantity IS DISTINCT FROM b.quantity OR a.unit_cost IS DISTINCT FROM b.unit_cost
                OR a.last_updated IS DISTINCT FROM b.last_updated THEN 'UPDATE' END AS operation
  FROM before b FULL OUTER JOIN after a ON a.inventory_id = b.inventory_id)
"""

AUDIT_TRAIL_SQL = _INVENTORY_CHANGES + """
SELECT row_number() OVER (ORDER BY record_id) AS position, 'site_inventory' AS table_name, operation, record_id,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS changed_at
FROM changes WHERE operation IS NOT NULL"""

CONFORM_TABLE_SQL = """
SELECT movement_id, movement_reference, product_id, from_warehouse_id, to_warehouse_id, quantity, movement_type,
       reason, related_table, related_id, created_by, created_at
FROM stock_movements"""
