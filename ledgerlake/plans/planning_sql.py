"""Reference SQL (DuckDB dialect) for the planning jobs, over the tables registered as views."""

from ledgerlake.plans.ledger_sql import VALIDATED

LAYER_AGING_SQL = """
WITH aged AS (
  SELECT *, floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(received_at)) / 86400000000) AS age
  FROM receipt_batches WHERE remaining_qty IS NOT NULL AND remaining_qty > 0)
SELECT product_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            ELSE 'over 180' END AS age_bucket,
       count(*) AS layers, sum(remaining_qty)::DECIMAL(38,4) AS remaining_qty,
       sum(remaining_qty * coalesce(unit_cost, 0))::DECIMAL(38,8) AS remaining_value
FROM aged GROUP BY 1, 2"""

STOCK_TURNOVER_BY_WAREHOUSE_SQL = VALIDATED + """,
agg AS (
  SELECT product_id, warehouse_id, sum(delta)::DECIMAL(18,4) AS on_hand,
         coalesce(sum(CASE WHEN movement_type = 'OUT' AND delta < 0 THEN -delta END), 0)::DECIMAL(18,4) AS issued_qty
  FROM legs GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN on_hand > 0 THEN issued_qty::DOUBLE / on_hand::DOUBLE END AS turnover_ratio FROM agg)
SELECT product_id, warehouse_id, on_hand, issued_qty, turnover_ratio,
       CASE WHEN turnover_ratio > 0 THEN 365.0 / turnover_ratio END AS doh
FROM r"""

OPEN_ORDER_EXPOSURE_SQL = VALIDATED + """,
bal AS (SELECT product_id, warehouse_id, sum(delta)::DECIMAL(18,4) AS on_hand FROM legs GROUP BY 1, 2),
inb AS (
  SELECT l.product_id, o.warehouse_id, sum(greatest(l.quantity - coalesce(l.received_quantity, 0), 0))::DECIMAL(18,4) AS q
  FROM purchase_order_lines l JOIN purchase_orders o USING (purchase_order_id)
  WHERE o.status IN ('DRAFT', 'PENDING') AND l.product_id IS NOT NULL AND o.warehouse_id IS NOT NULL AND l.quantity > 0
  GROUP BY 1, 2),
outb AS (
  SELECT l.product_id, o.warehouse_id, sum(greatest(l.quantity - coalesce(l.shipped_quantity, 0), 0))::DECIMAL(18,4) AS q
  FROM sales_order_lines l JOIN sales_orders o USING (sales_order_id)
  WHERE o.status = 'CONFIRMED' AND l.product_id IS NOT NULL AND o.warehouse_id IS NOT NULL AND l.quantity > 0
  GROUP BY 1, 2),
k AS (SELECT product_id, warehouse_id FROM bal UNION SELECT product_id, warehouse_id FROM inb
      UNION SELECT product_id, warehouse_id FROM outb)
SELECT k.product_id, k.warehouse_id, coalesce(b.on_hand, 0)::DECIMAL(18,4) AS on_hand,
       coalesce(i.q, 0)::DECIMAL(18,4) AS open_inbound, coalesce(o.q, 0)::DECIMAL(18,4) AS open_outbound,
       (coalesce(b.on_hand, 0) + coalesce(i.q, 0) - coalesce(o.q, 0))::DECIMAL(21,4) AS projected
FROM k LEFT JOIN bal b ON b.product_id = k.product_id AND b.warehouse_id = k.warehouse_id
LEFT JOIN inb i ON i.product_id = k.product_id AND i.warehouse_id = k.warehouse_id
LEFT JOIN outb o ON o.product_id = k.product_id AND o.warehouse_id = k.warehouse_id"""

DEMAND_FORECAST_BASELINE_SQL = """
WITH m AS (
  SELECT product_id, modified_date::DATE AS d, coalesce(quantity, 0) AS q,
         lower(movement_type) IN ('out', 'sale', 'dispatch', 'issued') AS is_demand
  FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY modified_date DESC NULLS LAST) AS n FROM stock_movements)
  WHERE n = 1 AND product_id IS NOT NULL AND modified_date IS NOT NULL),
cal AS (
  SELECT month(d)::INT AS month, isodow(d)::INT AS weekday, count(*) AS days
  FROM (SELECT unnest(generate_series((SELECT min(d) FROM m), (SELECT max(d) FROM m), INTERVAL 1 DAY)) AS d) GROUP BY 1, 2)
SELECT p.product_id, cal.month, cal.weekday, cal.days, coalesce(sum(m.q), 0)::DOUBLE / cal.days AS baseline_qty
FROM (SELECT DISTINCT product_id FROM m WHERE is_demand) p CROSS JOIN cal
LEFT JOIN m ON m.product_id = p.product_id AND m.is_demand AND month(m.d) = cal.month AND isodow(m.d) = cal.weekday
GROUP BY 1, 2, 3, 4"""

STOCKOUT_PERIODS_SQL = VALIDATED + """,
bal AS (
  SELECT product_id, warehouse_id, moved_at,
         sum(sum(delta)) OVER (PARTITION BY product_id, warehouse_id ORDER BY moved_at) AS balance
  FROM legs GROUP BY 1, 2, 3),
nxt AS (
  SELECT *, min(CASE WHEN balance > 0 THEN moved_at END) OVER (PARTITION BY product_id, warehouse_id ORDER BY moved_at
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at
  FROM bal)
SELECT product_id, warehouse_id, min(moved_at) AS started_at, ended_at, min(balance)::DECIMAL(18,4) AS lowest_balance
FROM nxt WHERE balance <= 0 GROUP BY product_id, warehouse_id, ended_at"""

LATEST_STOCK = """
WITH stock AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                              ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS n FROM stock_levels)
  WHERE n = 1)"""

ORDER_ALLOCATION_SQL = LATEST_STOCK + """,
wanted AS (
  SELECT l.sod_id, l.sales_order_id, l.product_id, o.warehouse_id, o.order_date,
         (l.quantity - coalesce(l.shipped_quantity, 0))::DECIMAL(18,4) AS open_qty
  FROM sales_order_lines l JOIN sales_orders o USING (sales_order_id)
  WHERE o.status = 'CONFIRMED' AND l.quantity - coalesce(l.shipped_quantity, 0) > 0),
run AS (
  SELECT w.*, greatest(coalesce(s.quantity + s.reserved_quantity, 0), 0) AS pool,
         sum(open_qty) OVER (PARTITION BY w.product_id, w.warehouse_id ORDER BY order_date, sales_order_id, sod_id) - open_qty AS earlier
  FROM wanted w LEFT JOIN stock s ON s.product_id = w.product_id AND s.warehouse_id = w.warehouse_id)
SELECT sod_id, sales_order_id, product_id, warehouse_id, open_qty,
       greatest(0, least(open_qty, pool - earlier))::DECIMAL(18,4) AS allocated_qty,
       (open_qty - greatest(0, least(open_qty, pool - earlier)))::DECIMAL(18,4) AS backorder_qty
FROM run"""

# Without the order ids, which only have to be new and shared within an order.
DRAFT_ORDER_LINES_SQL = LATEST_STOCK + """,
coming AS (
  SELECT l.product_id, o.warehouse_id, sum(greatest(l.quantity - coalesce(l.received_quantity, 0), 0)) AS q
  FROM purchase_order_lines l JOIN purchase_orders o USING (purchase_order_id)
  WHERE o.status IN ('DRAFT', 'PENDING') GROUP BY 1, 2),
short AS (
  SELECT p.supplier_id, s.warehouse_id, s.product_id, p.purchase_price::DECIMAL(18,4) AS unit_price,
         (coalesce(s.reorder_point, 0) + coalesce(s.safety_stock, 0) - s.quantity - coalesce(c.q, 0))::DECIMAL(18,4) AS quantity
  FROM stock s JOIN products p USING (product_id) JOIN suppliers u ON u.supplier_id = p.supplier_id
  LEFT JOIN coming c ON c.product_id = s.product_id AND c.warehouse_id = s.warehouse_id)
SELECT supplier_id, warehouse_id, product_id, quantity, unit_price,
       (sum(quantity * coalesce(unit_price, 0)) OVER (PARTITION BY supplier_id, warehouse_id))::DECIMAL(38,8) AS total_amount
FROM short WHERE quantity > 0"""

CATEGORY_SALES_SQL = """
WITH RECURSIVE reach(ancestor, node) AS (
  SELECT category_id, category_id FROM categories
  UNION
  SELECT r.ancestor, c.category_id FROM reach r JOIN categories c ON c.parent_category_id = r.node),
sold AS (
  SELECT p.category_id, coalesce(l.shipped_quantity, 0) AS units, coalesce(l.unit_price, 0) AS price,
         coalesce(p.purchase_price, 0) AS cost
  FROM sales_order_lines l JOIN sales_orders o USING (sales_order_id) JOIN products p USING (product_id)
  WHERE o.status = 'SHIPPED'),
own AS (
  SELECT category_id, sum(units) AS units, sum((units * price)::DECIMAL(38,8)) AS revenue, sum((units * cost)::DECIMAL(38,8)) AS cost
  FROM sold GROUP BY 1)
SELECT ancestor AS category_id, coalesce(sum(CASE WHEN node = ancestor THEN units END), 0)::DECIMAL(28,4) AS own_units,
       coalesce(sum(units), 0)::DECIMAL(28,4) AS units, coalesce(sum(revenue), 0)::DECIMAL(38,8) AS revenue,
       coalesce(sum(cost), 0)::DECIMAL(38,8) AS cost
FROM reach LEFT JOIN own ON own.category_id = node GROUP BY 1"""
