-- Per store and category: units expected in December 2025, units sold then and a year earlier.
WITH sold AS (
  SELECT o.store_id, p.category_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         coalesce(l.quantity, 0) AS units
  FROM (SELECT DISTINCT * FROM sales_order_line) l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  WHERE o.order_status = 'Completed' AND o.order_date < TIMESTAMP '2026-01-01'
),
learned AS (SELECT * FROM sold WHERE month >= DATE '2023-12-01' AND month < DATE '2025-12-01'),
chain AS (
  SELECT date_diff('month', min(month), DATE '2025-12-01') AS months, sum(units) AS units,
         sum(CASE WHEN month(month) = 12 THEN units ELSE 0 END) AS december_units
  FROM learned
),
rates AS (
  SELECT months,
         CASE WHEN months >= 12 AND december_units > 0 AND units > 0
              THEN december_units / (months // 12) / (units / months) ELSE 1 END AS season
  FROM chain
),
groups AS (
  SELECT store_id, category_name,
         sum(CASE WHEN month >= DATE '2023-12-01' AND month < DATE '2025-12-01' THEN units ELSE 0 END) AS units,
         sum(CASE WHEN month = DATE '2025-12-01' THEN units ELSE 0 END) AS actual,
         sum(CASE WHEN month = DATE '2024-12-01' THEN units ELSE 0 END) AS last_year
  FROM sold GROUP BY 1, 2 HAVING min(month) < DATE '2025-12-01'
)
SELECT store_id, category_name, greatest(coalesce(groups.units / months * season, 0), 0) AS forecast_units,
       CAST(actual AS BIGINT) AS actual_units, CAST(last_year AS BIGINT) AS last_year_units
FROM groups, rates
