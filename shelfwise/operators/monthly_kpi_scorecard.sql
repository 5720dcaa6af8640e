-- Per month of Completed orders from 2025-01-01 on.
WITH l AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, o.sales_order_id, o.customer_id,
         l.quantity * l.unit_price AS amount
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  WHERE o.order_status = 'Completed' AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT month, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, avg(CAST(amount AS DOUBLE)) AS avg_line_value,
       CAST(round(sum(amount) / count(DISTINCT customer_id), 2) AS DECIMAL(18,2)) AS revenue_per_customer
FROM l GROUP BY month
