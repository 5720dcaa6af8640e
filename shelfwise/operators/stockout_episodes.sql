-- Runs of days without stock, from a balance for every single day.
WITH m AS (
  SELECT store_id, product_id, CAST(transaction_date AS DATE) AS day, sum(quantity_change) AS change
  FROM (SELECT DISTINCT * FROM inventory_transaction) WHERE transaction_date < TIMESTAMP '2026-01-01' GROUP BY 1, 2, 3
),
d AS (
  SELECT store_id, product_id, CAST(unnest(generate_series(min(day), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM m GROUP BY 1, 2
),
b AS (
  SELECT d.*, sum(coalesce(m.change, 0)) OVER (PARTITION BY d.store_id, d.product_id ORDER BY d.day) AS balance
  FROM d LEFT JOIN m USING (store_id, product_id, day)
),
e AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY day) AS INTEGER) AS run FROM b WHERE balance <= 0
)
SELECT store_id, product_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(min(balance) AS BIGINT) AS lowest_balance, max(day) = DATE '2025-12-31' AS ongoing
FROM e GROUP BY store_id, product_id, run
