"""Reference SQL (DuckDB dialect) for the supply jobs, over the tables registered as views."""

from ledgerlake.plans.ledger_sql import SNAPSHOT, VALIDATED

LEAD_TIMES = """
received AS (SELECT purchase_order_id, max(received_at) AS received_at FROM purchase_receipts GROUP BY 1),
timed AS (
  SELECT supplier_id, warehouse_id, received_at::DATE - order_date AS days
  FROM purchase_orders JOIN received USING (purchase_order_id)
  WHERE status = 'RECEIVED' AND supplier_id IS NOT NULL AND warehouse_id IS NOT NULL AND received_at::DATE >= order_date),
lead AS (
  SELECT supplier_id, warehouse_id, count(*) AS orders, list_sort(list(days)) AS d FROM timed GROUP BY 1, 2),
lead_times AS (
  SELECT supplier_id, warehouse_id, orders, d[(orders + 1) // 2]::INT AS median_days, d[(9 * orders + 9) // 10]::INT AS p90_days FROM lead)"""

SUPPLIER_LEAD_TIMES_SQL = "WITH " + LEAD_TIMES + "SELECT * FROM lead_times"

SAFETY_STOCK_PLAN_SQL = VALIDATED + "," + LEAD_TIMES + """,
issues AS (SELECT product_id, from_warehouse_id AS warehouse_id, created_at::DATE AS day, quantity FROM valid WHERE movement_type = 'OUT'),
span AS (SELECT min(day) AS first, max(day) AS last FROM issues),
planned AS (
  SELECT k.*, CASE WHEN p90_days IS NOT NULL THEN greatest(p90_days, 1) END AS lead_days
  FROM (SELECT DISTINCT product_id, warehouse_id FROM issues) k LEFT JOIN products p USING (product_id)
  LEFT JOIN lead_times l ON l.supplier_id = p.supplier_id AND l.warehouse_id = k.warehouse_id),
daily AS (SELECT product_id, warehouse_id, day, sum(quantity) AS qty FROM issues GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM span),
upto AS (
  SELECT k.product_id, k.warehouse_id, k.lead_days, c.day,
         sum(coalesce(qty, 0)) OVER (PARTITION BY k.product_id, k.warehouse_id ORDER BY c.day) AS total,
         row_number() OVER (PARTITION BY k.product_id, k.warehouse_id ORDER BY c.day) AS i
  FROM planned k CROSS JOIN calendar c LEFT JOIN daily d ON d.product_id = k.product_id AND d.warehouse_id = k.warehouse_id AND d.day = c.day
  WHERE lead_days IS NOT NULL),
stretches AS (
  SELECT b.product_id, b.warehouse_id, b.total - coalesce(a.total, 0) AS demand
  FROM upto b LEFT JOIN upto a ON a.product_id = b.product_id AND a.warehouse_id = b.warehouse_id AND a.i = b.i - b.lead_days
  WHERE b.i >= b.lead_days),
figures AS (
  SELECT product_id, warehouse_id, sum(demand)::DOUBLE / count(*) AS reorder_point,
         list_sort(list(demand))[(95 * count(*) + 99) // 100]::DECIMAL(18,4) AS peak_qty
  FROM stretches GROUP BY ALL)
SELECT product_id, warehouse_id, lead_days, reorder_point, peak_qty,
       CASE WHEN peak_qty IS NOT NULL THEN greatest(peak_qty::DOUBLE - reorder_point, 0) END AS safety_stock
FROM planned LEFT JOIN figures USING (product_id, warehouse_id)"""

TRANSFER_PROPOSALS_SQL = "WITH " + SNAPSHOT.lstrip(", \n") + """,
ends AS (
  SELECT product_id, warehouse_id, quantity - coalesce(reorder_point, 0) - coalesce(safety_stock, 0) AS over FROM snap WHERE over <> 0),
line AS (
  SELECT *, sum(abs(over)) OVER (PARTITION BY product_id, over > 0 ORDER BY abs(over) DESC, warehouse_id) AS hi FROM ends)
SELECT s.product_id, s.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       (least(s.hi, t.hi) - greatest(s.hi - s.over, t.hi + t.over))::DECIMAL(18,4) AS quantity
FROM line s JOIN line t ON s.product_id = t.product_id AND s.over > 0 AND t.over < 0
WHERE least(s.hi, t.hi) > greatest(s.hi - s.over, t.hi + t.over)"""

DOUBLED_PRODUCTS_SQL = r"""
WITH named AS (SELECT product_id, lower(trim(sku, E' \t\r\n')) AS s FROM products),
merged AS (SELECT product_id, min(product_id) OVER (PARTITION BY s) AS kept_id FROM named WHERE s IS NOT NULL QUALIFY product_id > kept_id),
named_rows AS (
  SELECT product_id FROM stock_levels UNION ALL SELECT product_id FROM site_inventory UNION ALL SELECT product_id FROM stock_movements
  UNION ALL SELECT product_id FROM receipt_batches UNION ALL SELECT product_id FROM purchase_order_lines
  UNION ALL SELECT product_id FROM sales_order_lines)
SELECT product_id, kept_id, (SELECT count(*) FROM named_rows r WHERE r.product_id = m.product_id) AS moved_rows FROM merged m"""

# Every month end takes the versions known by then, and nets them from scratch.
CLOSING_RESTATEMENTS_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(created_at)::DATE), date_trunc('month', max(created_at)::DATE), INTERVAL 1 MONTH))::DATE AS month
  FROM stock_movements),
ends AS (SELECT month, (month + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS e FROM months),
versions AS (
  SELECT month, e, false AS is_final, m.* FROM ends, stock_movements m WHERE modified_date < e OR modified_date IS NULL
  UNION ALL SELECT month, e, true, m.* FROM ends, stock_movements m),
standing AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY month, is_final, movement_id ORDER BY modified_date DESC NULLS LAST) = 1),
valid AS (
  SELECT * FROM standing
  WHERE created_at < e AND product_id IN (SELECT product_id FROM products) AND quantity > 0
    AND (from_warehouse_id IS NULL OR from_warehouse_id IN (SELECT warehouse_id FROM warehouses))
    AND (to_warehouse_id IS NULL OR to_warehouse_id IN (SELECT warehouse_id FROM warehouses))
    AND CASE movement_type WHEN 'IN' THEN to_warehouse_id IS NOT NULL WHEN 'OUT' THEN from_warehouse_id IS NOT NULL
        WHEN 'TRANSFER' THEN from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL
        WHEN 'ADJUSTMENT' THEN from_warehouse_id IS NOT NULL OR to_warehouse_id IS NOT NULL ELSE false END),
legs AS (
  SELECT month, is_final, product_id, from_warehouse_id AS warehouse_id, -quantity AS delta FROM valid
  WHERE movement_type IN ('OUT', 'TRANSFER') OR (movement_type = 'ADJUSTMENT' AND to_warehouse_id IS NULL)
  UNION ALL
  SELECT month, is_final, product_id, to_warehouse_id, quantity FROM valid
  WHERE movement_type IN ('IN', 'TRANSFER') OR (movement_type = 'ADJUSTMENT' AND to_warehouse_id IS NOT NULL)),
balances AS (
  SELECT month, product_id, warehouse_id, coalesce(sum(delta) FILTER (NOT is_final), 0)::DECIMAL(18,4) AS reported_qty,
         coalesce(sum(delta) FILTER (is_final), 0)::DECIMAL(18,4) AS final_qty FROM legs GROUP BY ALL)
SELECT *, (final_qty - reported_qty)::DECIMAL(19,4) AS difference FROM balances WHERE final_qty <> reported_qty"""
