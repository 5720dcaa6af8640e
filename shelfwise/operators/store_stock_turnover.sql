-- Per store and month in 2023-2025: COGS, closing stock value and their ratio.
WITH fct_inventory AS (
  SELECT t.product_id AS product_key, t.store_id AS store_key,
         CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key, t.quantity_change
  FROM (SELECT DISTINCT * FROM inventory_transaction) t
  WHERE t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01'
    AND t.product_id IN (SELECT product_id FROM product)
    AND t.store_id IN (SELECT store_id FROM retail_store)
),
months AS (
  SELECT s.store_id, s.store_name, CAST(m AS DATE) AS month_start, year(m) * 100 + month(m) AS month_key
  FROM retail_store s, range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
),
delta AS (
  SELECT f.store_key AS store_id, f.date_key // 100 AS month_key, sum(f.quantity_change * p.standard_cost) AS d
  FROM fct_inventory f JOIN product p ON p.product_id = f.product_key GROUP BY 1, 2
),
closing AS (
  SELECT m.store_id, m.store_name, m.month_start,
         sum(d.d) OVER (PARTITION BY m.store_id ORDER BY m.month_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS stock_value
  FROM months m LEFT JOIN delta d ON d.store_id = m.store_id AND d.month_key = m.month_key
),
fct_sales AS (
  SELECT l.sales_order_line_id AS sales_line_key, l.sales_order_id, l.product_id AS product_key,
         o.store_id AS store_key, o.customer_id AS customer_key,
         CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
         l.quantity, l.unit_price, p.standard_cost, l.discount_amount,
         CAST(coalesce(r.returned, 0) AS BIGINT) AS return_quantity
  FROM (SELECT DISTINCT * FROM sales_order_line) l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  LEFT JOIN (SELECT sales_order_line_id, sum(return_quantity) AS returned FROM customer_return GROUP BY 1) r
    ON r.sales_order_line_id = l.sales_order_line_id
  WHERE o.order_date >= TIMESTAMP '2020-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
    AND o.store_id IN (SELECT store_id FROM retail_store)
    AND o.customer_id IN (SELECT customer_id FROM shopper)
),
c AS (SELECT store_key AS store_id, date_key // 100 AS month_key, sum(quantity * standard_cost) AS cogs
      FROM fct_sales GROUP BY 1, 2)
SELECT k.store_id, k.store_name, k.month_start, CAST(coalesce(c.cogs, 0) AS DECIMAL(38,2)) AS cogs,
       CAST(coalesce(k.stock_value, 0) AS DECIMAL(38,2)) AS stock_value,
       CASE WHEN coalesce(k.stock_value, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(c.cogs, 0) AS DOUBLE) / CAST(k.stock_value AS DOUBLE) END AS turnover
FROM closing k LEFT JOIN c ON c.store_id = k.store_id AND c.month_key = year(k.month_start) * 100 + month(k.month_start)
WHERE k.month_start >= DATE '2023-01-01' AND k.month_start < DATE '2026-01-01'
