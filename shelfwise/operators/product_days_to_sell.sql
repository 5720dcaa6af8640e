-- Per product over 2025: revenue, profit, margin, closing units and days to sell them.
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
),
s AS (
  SELECT product_key, sum(quantity * unit_price) AS revenue, sum(quantity * standard_cost) AS cogs,
         sum(quantity) AS units
  FROM fct_sales WHERE date_key BETWEEN 20250101 AND 20251231 GROUP BY 1
),
i AS (SELECT product_key, sum(quantity_change) AS closing_units FROM fct_inventory WHERE date_key <= 20251231 GROUP BY 1)
SELECT coalesce(s.product_key, i.product_key) AS product_key, CAST(s.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(s.revenue - s.cogs AS DECIMAL(38,2)) AS profit,
       CAST(s.revenue - s.cogs AS DOUBLE) / NULLIF(CAST(s.revenue AS DOUBLE), 0) AS margin,
       CAST(i.closing_units AS BIGINT) AS closing_units,
       CASE WHEN s.units <> 0 THEN CAST(i.closing_units AS DOUBLE) * 365 / s.units END AS days_to_sell
FROM s FULL JOIN i ON s.product_key = i.product_key
