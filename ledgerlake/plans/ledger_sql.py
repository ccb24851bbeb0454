"""Reference SQL (DuckDB dialect) for the ledger jobs, over the tables registered as views."""

from ledgerlake.plans.kpis_sql import CURRENT_MOVEMENTS

VALIDATED = "WITH " + CURRENT_MOVEMENTS + """,
v AS (
  SELECT m.*, CASE
    WHEN m.product_id IS NULL THEN 'null_product'
    WHEN m.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    WHEN m.quantity IS NULL OR m.quantity <= 0 THEN 'bad_quantity'
    WHEN m.movement_type IS NULL OR m.movement_type NOT IN ('IN', 'OUT', 'TRANSFER', 'ADJUSTMENT') THEN 'bad_type'
    WHEN (m.movement_type = 'IN' AND m.to_warehouse_id IS NULL)
      OR (m.movement_type = 'OUT' AND m.from_warehouse_id IS NULL)
      OR (m.movement_type = 'TRANSFER' AND (m.from_warehouse_id IS NULL OR m.to_warehouse_id IS NULL))
      OR (m.movement_type = 'ADJUSTMENT' AND m.from_warehouse_id IS NULL AND m.to_warehouse_id IS NULL)
      THEN 'missing_endpoint'
    WHEN (m.from_warehouse_id IS NOT NULL AND m.from_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses))
      OR (m.to_warehouse_id IS NOT NULL AND m.to_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses))
      THEN 'unknown_warehouse'
  END AS reject_reason
  FROM cur_mov m),
valid AS (SELECT * EXCLUDE (reject_reason) FROM v WHERE reject_reason IS NULL),
legs AS (
  SELECT movement_id, 1 AS leg_no, product_id, from_warehouse_id AS warehouse_id, -quantity AS delta, unit_cost,
         created_at AS moved_at, movement_type
  FROM valid WHERE movement_type IN ('OUT', 'TRANSFER') OR (movement_type = 'ADJUSTMENT' AND to_warehouse_id IS NULL)
  UNION ALL
  SELECT movement_id, 2, product_id, to_warehouse_id, quantity, unit_cost, created_at, movement_type
  FROM valid WHERE movement_type IN ('IN', 'TRANSFER') OR (movement_type = 'ADJUSTMENT' AND to_warehouse_id IS NOT NULL)),
gated AS (
  SELECT *, sum(CASE WHEN leg_no = 2 THEN 1 ELSE 0 END) OVER (
              PARTITION BY product_id, warehouse_id ORDER BY moved_at, movement_id, leg_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS credits_so_far
  FROM legs)
"""

VALIDATE_MOVEMENTS_SQL = VALIDATED + "SELECT movement_id, reject_reason IS NULL AS valid, reject_reason AS reason FROM v"

_LEG_COLUMNS = "movement_id, leg_no::INTEGER AS leg_no, product_id, warehouse_id, delta::DECIMAL(18,4) AS delta, " \
               "unit_cost, moved_at"

LEGS_IN_SQL = VALIDATED + f"SELECT {_LEG_COLUMNS} FROM legs WHERE movement_type = 'IN'"
LEGS_OUT_SQL = VALIDATED + f"SELECT {_LEG_COLUMNS} FROM legs WHERE movement_type = 'OUT'"
LEGS_TRANSFER_SQL = VALIDATED + f"SELECT {_LEG_COLUMNS} FROM legs WHERE movement_type = 'TRANSFER'"
LEGS_ADJUSTMENT_SQL = VALIDATED + f"SELECT {_LEG_COLUMNS} FROM legs WHERE movement_type = 'ADJUSTMENT'"

_BALANCE = ("SELECT product_id, warehouse_id, sum(delta)::DECIMAL(18,4) AS quantity, "
            "max(moved_at) AS last_movement_at FROM {src} {where} GROUP BY product_id, warehouse_id")

STOCK_BALANCES_CREATE_SQL = VALIDATED + _BALANCE.format(src="legs", where="")
STOCK_BALANCES_SKIP_SQL = VALIDATED + _BALANCE.format(src="gated", where="WHERE leg_no = 2 OR credits_so_far > 0")
POST_MOVEMENTS_SQL = STOCK_BALANCES_SKIP_SQL
STOCK_BALANCES_AS_OF_SQL = VALIDATED + _BALANCE.format(
    src="legs", where="WHERE moved_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'")

SNAPSHOT = """,
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                 ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS rn
    FROM stock_levels) WHERE rn = 1)
"""

STOCK_UPSERT_SQL = VALIDATED + SNAPSHOT + """,
counted AS (
  SELECT g.* FROM gated g
  WHERE g.leg_no = 2 OR g.credits_so_far > 0
     OR EXISTS (SELECT 1 FROM snap s WHERE s.product_id = g.product_id AND s.warehouse_id = g.warehouse_id)),
moved AS (SELECT product_id, warehouse_id, sum(delta) AS d, max(moved_at) AS t FROM counted GROUP BY 1, 2)
SELECT coalesce(s.product_id, m.product_id) AS product_id, coalesce(s.warehouse_id, m.warehouse_id) AS warehouse_id,
       (coalesce(s.quantity, 0) + coalesce(m.d, 0))::DECIMAL(18,4) AS quantity,
       CASE WHEN s.product_id IS NOT NULL THEN s.reserved_quantity ELSE 0 END::DECIMAL(18,4) AS reserved_quantity,
       CASE WHEN s.product_id IS NOT NULL THEN s.reorder_point ELSE 0 END::DECIMAL(18,4) AS reorder_point,
       CASE WHEN s.product_id IS NOT NULL THEN s.safety_stock ELSE 0 END::DECIMAL(18,4) AS safety_stock,
       greatest(s.last_movement_at, m.t) AS last_movement_at
FROM snap s FULL OUTER JOIN moved m ON s.product_id = m.product_id AND s.warehouse_id = m.warehouse_id"""

RECORD_MOVEMENTS_SQL = VALIDATED + """
SELECT movement_id, product_id,
       CASE WHEN movement_type = 'IN' THEN to_warehouse_id ELSE from_warehouse_id END AS warehouse_id,
       movement_type, quantity, unit_cost, related_table AS reference_type, related_id AS reference_id,
       reason AS notes, created_at
FROM valid WHERE movement_type IN ('IN', 'OUT')"""

TRANSFER_EXPANSION_SQL = VALIDATED + """
SELECT movement_id, 1 AS seq, product_id, from_warehouse_id AS warehouse_id, 'OUT' AS movement_type, quantity,
       unit_cost, created_at FROM valid WHERE movement_type = 'TRANSFER'
UNION ALL
SELECT movement_id, 2, product_id, to_warehouse_id, 'IN', quantity, unit_cost, created_at
FROM valid WHERE movement_type = 'TRANSFER'"""

STOCK_RECONCILIATION_SQL = VALIDATED + SNAPSHOT + """,
led AS (SELECT product_id, warehouse_id, sum(delta)::DECIMAL(18,4) AS q FROM legs GROUP BY 1, 2)
SELECT coalesce(s.product_id, l.product_id) AS product_id, coalesce(s.warehouse_id, l.warehouse_id) AS warehouse_id,
       s.quantity AS stored_qty, l.q AS ledger_qty,
       (coalesce(s.quantity, 0) - coalesce(l.q, 0))::DECIMAL(19,4) AS difference
FROM snap s FULL OUTER JOIN led l ON s.product_id = l.product_id AND s.warehouse_id = l.warehouse_id
WHERE coalesce(s.quantity, 0) <> coalesce(l.q, 0)"""

REORDER_CHECK_SQL = """
SELECT s.stock_id, p.product_id, p.name AS product_name, s.warehouse_id,
       coalesce(s.quantity, 0)::DECIMAL(18,4) AS current_qty, s.reorder_point, s.safety_stock
FROM products p LEFT JOIN stock_levels s ON s.product_id = p.product_id
WHERE coalesce(s.quantity, 0) <= coalesce(s.reorder_point, 0) + coalesce(s.safety_stock, 0)"""

_LAYERED = """
WITH lay AS (SELECT * FROM receipt_batches WHERE remaining_qty IS NOT NULL AND remaining_qty >= 0),
pri AS (
  SELECT *, coalesce(sum(remaining_qty) OVER (
              PARTITION BY product_id, warehouse_id ORDER BY received_at {dir}, batch_id {dir}
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM lay)
SELECT s.stock_id, s.product_id, s.warehouse_id, s.quantity AS total_qty,
       coalesce(sum(greatest(0, least(p.remaining_qty, s.quantity - p.prior)) * coalesce(p.unit_cost, 0)), 0)
         ::DECIMAL(38,8) AS total_value
FROM stock_levels s LEFT JOIN pri p ON s.product_id = p.product_id AND s.warehouse_id = p.warehouse_id
GROUP BY s.stock_id, s.product_id, s.warehouse_id, s.quantity"""

VALUATION_FIFO_SQL = _LAYERED.format(dir="ASC")
VALUATION_LIFO_SQL = _LAYERED.format(dir="DESC")

VALUATION_AVG_SQL = """
SELECT s.stock_id, s.product_id, s.warehouse_id, s.quantity AS total_qty,
       coalesce(sum(CASE WHEN b.unit_cost IS NOT NULL AND b.remaining_qty IS NOT NULL
                         THEN b.received_qty * b.unit_cost END), 0)::DECIMAL(38,8) AS total_value
FROM stock_levels s LEFT JOIN receipt_batches b ON s.product_id = b.product_id AND s.warehouse_id = b.warehouse_id
GROUP BY s.stock_id, s.product_id, s.warehouse_id, s.quantity"""

VALUATION_WEIGHTED_AVG_SQL = """
WITH c AS (
  SELECT product_id, warehouse_id, sum(received_qty * unit_cost)::DOUBLE AS cost, sum(received_qty)::DOUBLE AS qty
  FROM receipt_batches WHERE unit_cost IS NOT NULL GROUP BY 1, 2)
SELECT s.stock_id, s.product_id, s.warehouse_id, s.quantity AS total_qty,
       coalesce(s.quantity::DOUBLE * (c.cost / nullif(c.qty, 0)), 0.0) AS total_value
FROM stock_levels s LEFT JOIN c ON s.product_id = c.product_id AND s.warehouse_id = c.warehouse_id"""

STOCK_VALUATION_SQL = (
    "SELECT 'FIFO' AS method, stock_id, product_id, warehouse_id, total_qty, total_value::DOUBLE AS total_value FROM ("
    + VALUATION_FIFO_SQL + ")\nUNION ALL\n"
    "SELECT 'LIFO', stock_id, product_id, warehouse_id, total_qty, total_value::DOUBLE FROM ("
    + VALUATION_LIFO_SQL + ")\nUNION ALL\n"
    "SELECT 'AVG', stock_id, product_id, warehouse_id, total_qty, total_value::DOUBLE FROM ("
    + VALUATION_AVG_SQL + ")\nUNION ALL\n"
    "SELECT 'WEIGHTED_AVG', stock_id, product_id, warehouse_id, total_qty, total_value FROM ("
    + VALUATION_WEIGHTED_AVG_SQL + ")")

# Cost layers: with cum_in / cum_out the running credits and debits of a key in ledger order,
# the units taken from layers so far are cum_out - max(0, running max of (cum_out - cum_in)).
COST_LAYERS_BODY = VALIDATED + """,
pos AS (
  SELECT *,
         sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w AS cum_in,
         sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w AS cum_out
  FROM legs
  WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY moved_at, movement_id, leg_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
taken AS (
  SELECT *, cum_out - greatest(0, max(cum_out - cum_in) OVER (
              PARTITION BY product_id, warehouse_id ORDER BY moved_at, movement_id, leg_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS taken
  FROM pos),
fin AS (SELECT product_id, warehouse_id, max(taken) AS taken_final FROM taken GROUP BY 1, 2),
lay AS (
  SELECT t.*, least(t.delta, greatest(0, f.taken_final - (t.cum_in - t.delta))) AS consumed
  FROM taken t JOIN fin f USING (product_id, warehouse_id) WHERE t.delta > 0),
layers AS (
  SELECT l.movement_id, l.product_id, l.warehouse_id, l.delta::DECIMAL(18,4) AS received_qty,
         (l.delta - l.consumed)::DECIMAL(18,4) AS remaining_qty, l.unit_cost, l.moved_at AS received_at,
         CASE WHEN l.delta - l.consumed = 0 THEN (
           SELECT min(d.moved_at) FROM taken d
           WHERE d.product_id = l.product_id AND d.warehouse_id = l.warehouse_id AND d.delta < 0
             AND d.taken >= l.cum_in) END AS consumed_at
  FROM lay l)
"""

COST_LAYERS_SQL = COST_LAYERS_BODY + "SELECT * FROM layers"

VALUATION_FROM_LEDGER_SQL = COST_LAYERS_BODY + """,
bal AS (SELECT product_id, warehouse_id, sum(delta)::DECIMAL(18,4) AS q FROM legs GROUP BY 1, 2),
pri AS (
  SELECT *, coalesce(sum(remaining_qty) OVER (
              PARTITION BY product_id, warehouse_id ORDER BY received_at, movement_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM layers WHERE remaining_qty > 0)
SELECT b.product_id, b.warehouse_id, b.q AS total_qty,
       coalesce(sum(greatest(0, least(p.remaining_qty, b.q - p.prior)) * coalesce(p.unit_cost, 0)), 0)
         ::DECIMAL(38,8) AS total_value
FROM bal b LEFT JOIN pri p ON b.product_id = p.product_id AND b.warehouse_id = p.warehouse_id
GROUP BY b.product_id, b.warehouse_id, b.q"""
