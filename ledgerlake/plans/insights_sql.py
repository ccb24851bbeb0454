"""Reference SQL (DuckDB) for the pattern jobs."""

CURRENT = """
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY modified_date DESC NULLS LAST) AS n FROM stock_movements)
  WHERE n = 1)"""

SMOOTHED_DEMAND_SQL = CURRENT.replace("WITH", "WITH RECURSIVE", 1) + """,
dated AS (SELECT *, modified_date::DATE AS day FROM current WHERE product_id IS NOT NULL AND modified_date IS NOT NULL),
daily AS (
  SELECT product_id, day, sum(coalesce(quantity, 0))::DOUBLE AS qty FROM dated
  WHERE lower(movement_type) IN ('out', 'sale', 'dispatch', 'issued') GROUP BY 1, 2),
days AS (
  SELECT product_id, day, sum(qty) AS qty FROM (
    FROM daily UNION ALL SELECT DISTINCT product_id, (SELECT max(day) FROM dated), 0 FROM daily) GROUP BY 1, 2),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) AS i,
         day - lag(day) OVER (PARTITION BY product_id ORDER BY day) AS gap FROM days),
levels AS (
  SELECT product_id, i, day, qty, qty AS level FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.product_id, n.i, n.day, n.qty, 0.2::DOUBLE * n.qty + pow(0.8, n.gap) * l.level
  FROM levels l JOIN numbered n ON n.product_id = l.product_id AND n.i = l.i + 1)
SELECT product_id, day AS date, qty AS demand_qty, level FROM levels"""

MOVEMENT_ANOMALIES_SQL = CURRENT + """,
kept AS (SELECT *, (quantity * 10000)::DOUBLE AS u FROM current WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
usual AS (SELECT product_id, median(u) AS m FROM kept GROUP BY 1),
spread AS (SELECT product_id, any_value(m) AS m, median(abs(u - m)) AS s FROM kept JOIN usual USING (product_id) GROUP BY 1)
SELECT movement_id, product_id, quantity, m / 10000 AS usual_qty, s / 10000 AS spread
FROM kept JOIN spread USING (product_id) WHERE abs(u - m) > 5 * s"""

# Exact numbers; the job's are approximate.
DISTINCT_PRODUCTS_MOVED_SQL = """
WITH kept AS (SELECT *, created_at::DATE AS day FROM stock_movements WHERE product_id IS NOT NULL),
ends AS (
  SELECT from_warehouse_id AS warehouse_id, day, product_id FROM kept UNION SELECT to_warehouse_id, day, product_id FROM kept),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM kept),
sites AS (SELECT DISTINCT warehouse_id FROM ends WHERE warehouse_id IS NOT NULL)
SELECT s.warehouse_id, c.date, count(DISTINCT e.product_id) AS products_30d
FROM sites s CROSS JOIN calendar c LEFT JOIN ends e ON e.warehouse_id = s.warehouse_id AND e.day BETWEEN c.date - 29 AND c.date
GROUP BY 1, 2"""

STOCK_VALUE_CUBE_SQL = """
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC NULLS LAST) AS n FROM site_inventory)
  WHERE n = 1),
valued AS (
  SELECT p.category_id, i.site_id, CASE WHEN isnan(quantity) THEN 0 ELSE coalesce(quantity, 0) END AS q,
         CASE WHEN isnan(unit_cost) THEN 0 ELSE coalesce(unit_cost, 0) END AS c
  FROM current i LEFT JOIN products p USING (product_id))
SELECT grouping(category_id) = 1 AS all_categories, grouping(site_id) = 1 AS all_sites, category_id, site_id,
       count(*) AS inventory_rows, sum(q) AS quantity, sum(q * c) AS inventory_value
FROM valued GROUP BY CUBE (category_id, site_id)"""

SAME_CUSTOMERS_SQL = r"""
WITH names AS (
  SELECT customer_name AS name, count(*) AS orders, trim(regexp_replace(lower(customer_name), '[ \t\r\n]+', ' ', 'g')) AS form
  FROM sales_orders WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.form, b.form)::INT AS distance, a.orders AS orders_a, b.orders AS orders_b
FROM names a JOIN names b ON a.name < b.name AND 10 * levenshtein(a.form, b.form) <= greatest(length(a.form), length(b.form))"""
