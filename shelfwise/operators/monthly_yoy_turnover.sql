-- Per month in 2023-2025: revenue, COGS, profit, closing stock, prior-year revenue, growth, turnover.
WITH fct_sales AS (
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
), fct_inventory AS (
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
),
sales AS (
  SELECT date_key // 100 AS month_key, sum(quantity * unit_price) AS revenue, sum(quantity * standard_cost) AS cogs
  FROM fct_sales GROUP BY 1
),
r AS (
  SELECT c.month_key, strftime(c.month_start, '%Y-%b') AS month_label,
         s.revenue AS raw_revenue, coalesce(s.revenue, 0) AS revenue, coalesce(s.cogs, 0) AS cogs,
         coalesce(c.stock_value, 0) AS stock_value
  FROM closing c LEFT JOIN sales s USING (month_key)
  WHERE c.month_start >= DATE '2023-01-01' AND c.month_start < DATE '2026-01-01'
),
w AS (SELECT *, lag(raw_revenue, 12, 0) OVER (ORDER BY month_key) AS prior_revenue FROM r)
SELECT month_label, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cogs AS DECIMAL(38,2)) AS cogs,
       CAST(revenue - cogs AS DECIMAL(38,2)) AS profit, CAST(stock_value AS DECIMAL(38,2)) AS stock_value,
       CAST(prior_revenue AS DECIMAL(38,2)) AS prior_revenue,
       CASE WHEN prior_revenue = 0 THEN 0.0 ELSE CAST(revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) END
         AS growth,
       CASE WHEN stock_value = 0 THEN 0.0 ELSE CAST(cogs AS DOUBLE) / CAST(stock_value AS DOUBLE) END AS turnover
FROM w
