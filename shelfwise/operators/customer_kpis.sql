-- Average order value, VIP customers and Churn Risk revenue in 2025.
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
), seg AS (
  SELECT customer_key,
         date_diff('day', strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d'),
                   strptime(CAST((SELECT max(date_key) FROM fct_sales) AS VARCHAR), '%Y%m%d')) AS recency_days,
         count(DISTINCT sales_order_id) AS orders, sum(quantity * unit_price) AS spend
  FROM fct_sales GROUP BY customer_key
),
segs AS (
  SELECT *, CASE WHEN spend >= 200000 THEN '1. VIP (High Value)'
                 WHEN recency_days >= 70 THEN '4. Churn Risk'
                 WHEN orders < 30 AND recency_days <= 30 THEN '3. Occasional'
                 ELSE '2. Regular' END AS segment
  FROM seg
),
p AS (SELECT * FROM fct_sales WHERE date_key BETWEEN 20250101 AND 20251231)
SELECT CAST(sum(p.quantity * p.unit_price) AS DOUBLE) / count(DISTINCT p.sales_order_id) AS avg_order_value,
       CAST(count(DISTINCT CASE WHEN s.segment = '1. VIP (High Value)' THEN p.customer_key END) AS BIGINT)
         AS vip_customers,
       CAST(coalesce(sum(CASE WHEN s.segment = '4. Churn Risk' THEN p.quantity * p.unit_price END), 0)
         AS DECIMAL(38,2)) AS churn_risk_revenue
FROM p LEFT JOIN segs s USING (customer_key)
