"""Reference SQL (DuckDB dialect) for the KPI jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the tests compare the Spark jobs with these statements.
"""

# Shared building blocks: current versions and the cleaned ETL frames.
CURRENT_MOVEMENTS = """
cur_mov AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY modified_date DESC NULLS LAST) AS rn
    FROM stock_movements) WHERE rn = 1)"""

KPI_MOVEMENTS = CURRENT_MOVEMENTS + """,
kpi_mov AS (
  SELECT * REPLACE (coalesce(quantity, 0) AS quantity) FROM cur_mov WHERE product_id IS NOT NULL)"""

TIMED_MOVEMENTS = KPI_MOVEMENTS + """,
timed AS (SELECT *, modified_date AS event_time FROM kpi_mov WHERE modified_date IS NOT NULL)"""

KPI_INVENTORY = """
kpi_inv AS (
  SELECT * EXCLUDE (rn) REPLACE (
      CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS quantity,
      CASE WHEN unit_cost IS NULL OR isnan(unit_cost) THEN 0.0 ELSE unit_cost END AS unit_cost)
  FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC NULLS LAST) AS rn
        FROM site_inventory) WHERE rn = 1)"""

AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

CLEAN_MOVEMENTS_SQL = """
SELECT * REPLACE (coalesce(quantity, 0)::DECIMAL(18,4) AS quantity)
FROM stock_movements WHERE product_id IS NOT NULL"""

CLEAN_INVENTORY_SQL = """
SELECT inventory_id, product_id, site_id,
       CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS quantity,
       CASE WHEN unit_cost IS NULL OR isnan(unit_cost) THEN 0.0 ELSE unit_cost END AS unit_cost,
       last_updated
FROM site_inventory"""

RESOLVE_EVENT_TIME_SQL = """
SELECT movement_id, product_id, movement_type, coalesce(quantity, 0)::DECIMAL(18,4) AS quantity,
       modified_date AS event_time, CAST(timezone('UTC', modified_date) AS DATE) AS event_date
FROM stock_movements WHERE product_id IS NOT NULL AND modified_date IS NOT NULL"""

OUTBOUND_MOVEMENTS_SQL = """
SELECT * FROM stock_movements WHERE lower(movement_type) IN ('out', 'sale', 'dispatch', 'issued')"""

NORMALIZE_COLUMNS_SQL = """
SELECT *, 0.0::DOUBLE AS unit_cost FROM stock_levels"""

PRODUCT_STOCK_VALUE_SQL = "WITH " + KPI_INVENTORY + """
SELECT product_id, sum(quantity) AS quantity, coalesce(avg(unit_cost), 0.0) AS unit_cost,
       sum(quantity) * coalesce(avg(unit_cost), 0.0) AS inventory_value
FROM kpi_inv WHERE product_id IS NOT NULL GROUP BY product_id"""

_PROFILE = "WITH " + KPI_INVENTORY + "," + KPI_MOVEMENTS + """,
stock AS (
  SELECT product_id, sum(quantity) AS quantity, sum(quantity) * coalesce(avg(unit_cost), 0.0) AS inventory_value
  FROM kpi_inv WHERE product_id IS NOT NULL GROUP BY product_id),
prof AS (
  SELECT product_id,
         coalesce(sum(CASE WHEN lower(movement_type) IN ('out', 'sale', 'dispatch', 'issued')
                           THEN quantity END), 0)::DOUBLE AS cogs_quantity,
         max(modified_date) AS last_movement
  FROM kpi_mov GROUP BY product_id),
base AS (
  SELECT s.product_id, s.quantity, s.inventory_value, coalesce(p.cogs_quantity, 0.0) AS cogs_quantity,
         p.last_movement,
         CASE WHEN s.quantity > 0 THEN coalesce(p.cogs_quantity, 0.0) / s.quantity END AS turnover_ratio,
         (epoch_us(""" + AS_OF + """) - epoch_us(p.last_movement)) / 86400000000.0 AS age_days
  FROM stock s LEFT JOIN prof p USING (product_id))
"""

OUTBOUND_QUANTITY_SQL = _PROFILE + "SELECT product_id, cogs_quantity FROM base"

TURNOVER_RATIO_SQL = _PROFILE + "SELECT product_id, quantity, cogs_quantity, turnover_ratio FROM base"

DAYS_ON_HAND_SQL = _PROFILE + """
SELECT product_id, turnover_ratio, CASE WHEN turnover_ratio > 0 THEN 365.0 / turnover_ratio END AS doh FROM base"""

DEAD_STOCK_SQL = _PROFILE + """
SELECT product_id, age_days AS days_since_last_movement, coalesce(age_days > 180, false) AS dead_stock FROM base"""

INVENTORY_SUMMARY_SQL = _PROFILE + """
SELECT product_id, quantity, inventory_value, turnover_ratio,
       CASE WHEN turnover_ratio > 0 THEN 365.0 / turnover_ratio END AS doh,
       coalesce(age_days > 180, false) AS dead_stock
FROM base"""

MOVEMENT_RECENCY_SQL = "WITH " + KPI_MOVEMENTS + """
SELECT product_id, max(modified_date) AS last_movement,
       (epoch_us(""" + AS_OF + """) - epoch_us(max(modified_date))) / 86400000000.0 AS days_since_last_movement
FROM kpi_mov GROUP BY product_id"""

DAILY_MOVEMENT_SQL = "WITH " + TIMED_MOVEMENTS + """
SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS date, sum(quantity)::DOUBLE AS quantity
FROM timed GROUP BY 1, 2"""

DAILY_AVG_PEAK_SQL = "WITH " + TIMED_MOVEMENTS + """,
daily AS (SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS date, sum(quantity)::DOUBLE AS q
          FROM timed GROUP BY 1, 2)
SELECT product_id, avg(q) AS avg_daily, max(q) AS peak_daily FROM daily GROUP BY product_id"""

_WINDOWS = "WITH " + TIMED_MOVEMENTS + """,
t AS (SELECT max(event_time) AS t FROM timed),
win AS (
  SELECT product_id,
         coalesce(sum(CASE WHEN event_time >= t.t - INTERVAL 30 DAY AND event_time <= t.t THEN quantity END), 0)::DOUBLE
           AS w1_qty,
         coalesce(sum(CASE WHEN event_time >= t.t - INTERVAL 60 DAY AND event_time < t.t - INTERVAL 30 DAY
                           THEN quantity END), 0)::DOUBLE AS w2_qty
  FROM timed, t GROUP BY product_id)
"""

TRAILING_WINDOWS_SQL = _WINDOWS + "SELECT product_id, w1_qty, w2_qty FROM win"

MOVEMENT_TREND_SQL = _WINDOWS + """
SELECT product_id, CASE WHEN w2_qty > 0 THEN (w1_qty - w2_qty) / w2_qty END AS trend_pct FROM win"""

MOVEMENT_SUMMARY_SQL = _WINDOWS + """,
daily AS (SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS date, sum(quantity)::DOUBLE AS q
          FROM timed GROUP BY 1, 2),
ap AS (SELECT product_id, avg(q) AS avg_daily, max(q) AS peak_daily FROM daily GROUP BY product_id)
SELECT product_id, avg_daily, peak_daily, w1_qty, w2_qty,
       CASE WHEN w2_qty > 0 THEN (w1_qty - w2_qty) / w2_qty END AS trend_pct
FROM ap JOIN win USING (product_id)"""

SITE_UTILIZATION_SQL = "WITH " + KPI_INVENTORY + """
SELECT site_id, sum(quantity) AS quantity, 100000::BIGINT AS capacity, sum(quantity) / 100000.0 AS utilization
FROM kpi_inv WHERE site_id IS NOT NULL GROUP BY site_id"""

OVERALL_UTILIZATION_SQL = "WITH " + KPI_INVENTORY + """
SELECT 'ALL' AS site_id, coalesce(sum(quantity), 0.0) AS quantity, 100000::BIGINT AS capacity,
       coalesce(sum(quantity), 0.0) / 100000.0 AS utilization
FROM kpi_inv"""

TRANSFER_FLOWS_SQL = "WITH " + KPI_MOVEMENTS + """
SELECT from_warehouse_id AS src, to_warehouse_id AS dst, sum(quantity)::DOUBLE AS quantity
FROM kpi_mov WHERE from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL GROUP BY 1, 2"""

WAREHOUSE_SUMMARY_SQL = "WITH " + KPI_INVENTORY + "," + KPI_MOVEMENTS + """,
sites AS (SELECT site_id, sum(quantity) AS quantity FROM kpi_inv WHERE site_id IS NOT NULL GROUP BY site_id),
lanes AS (SELECT from_warehouse_id AS src, to_warehouse_id AS dst, sum(quantity)::DOUBLE AS transfer_quantity
          FROM kpi_mov WHERE from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL GROUP BY 1, 2)
SELECT site_id, quantity, 100000::BIGINT AS capacity, quantity / 100000.0 AS utilization, src, dst,
       transfer_quantity
FROM sites LEFT JOIN lanes ON sites.site_id = lanes.src"""

ROW_INVENTORY_VALUE_SQL = "WITH " + KPI_INVENTORY + """
SELECT inventory_id, product_id, site_id, quantity, unit_cost, last_updated, quantity * unit_cost AS inventory_value
FROM kpi_inv"""

HOLDING_COST_SQL = "WITH " + KPI_INVENTORY + """
SELECT inventory_id, product_id, quantity * unit_cost AS inventory_value,
       quantity * unit_cost * 0.20 AS annual_holding_cost
FROM kpi_inv"""

_PARETO = "WITH " + KPI_INVENTORY + """,
vals AS (SELECT product_id, sum(quantity * unit_cost) AS inventory_value
         FROM kpi_inv WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (
  SELECT product_id, inventory_value,
         sum(inventory_value) OVER (ORDER BY inventory_value DESC, product_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_value,
         sum(inventory_value) OVER () AS total
  FROM vals),
pareto AS (
  SELECT product_id, inventory_value, cum_value,
         cum_value / CASE WHEN total > 0 THEN total ELSE 1.0 END AS pct_cum FROM ranked)
"""

VALUE_PARETO_SQL = _PARETO + "SELECT product_id, inventory_value, cum_value, pct_cum FROM pareto"

ABC_CLASSIFICATION_SQL = _PARETO + """
SELECT product_id, CASE WHEN pct_cum <= 0.80 THEN 'A' WHEN pct_cum <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM pareto"""

FINANCIAL_SUMMARY_SQL = _PARETO + """
SELECT i.inventory_id, i.product_id, i.site_id, i.quantity, i.unit_cost, i.last_updated,
       i.quantity * i.unit_cost AS inventory_value, i.quantity * i.unit_cost * 0.20 AS annual_holding_cost,
       CASE WHEN p.pct_cum <= 0.80 THEN 'A' WHEN p.pct_cum <= 0.95 THEN 'B' WHEN p.pct_cum IS NOT NULL THEN 'C' END
         AS class
FROM kpi_inv i LEFT JOIN pareto p USING (product_id)"""
