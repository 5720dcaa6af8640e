-- Closing stock value at standard cost per calendar month from 2023-01.
WITH fct_inventory AS (
  SELECT t.transaction_id AS inventory_key, t.product_id AS product_key, t.store_id AS store_key,
         CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key, t.quantity_change, t.transaction_type
  FROM (SELECT DISTINCT * FROM inventory_transaction) t
  WHERE t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01'
    AND t.product_id IN (SELECT product_id FROM product)
    AND t.store_id IN (SELECT store_id FROM retail_store)
), months AS (
  SELECT CAST(m AS DATE) AS month_start, year(m) * 100 + month(m) AS month_key
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
), delta AS (
  SELECT f.date_key // 100 AS month_key, sum(f.quantity_change * p.standard_cost) AS d
  FROM fct_inventory f JOIN product p ON p.product_id = f.product_key GROUP BY 1
),
closing AS (
  SELECT m.month_start, m.month_key,
         sum(d.d) OVER (ORDER BY m.month_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_value
  FROM months m LEFT JOIN delta d USING (month_key)
)
SELECT month_start, CAST(stock_value AS DECIMAL(38,2)) AS stock_value FROM closing
WHERE month_start >= DATE '2023-01-01'
