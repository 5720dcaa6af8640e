-- Per customer with Completed purchases: recency, orders, spend and rule-based segment.
WITH anchor AS (SELECT max(order_date) AS a FROM sales_order),
l AS (
  SELECT o.customer_id, o.sales_order_id, o.order_date, l.quantity * l.unit_price AS amount
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
),
c AS (
  SELECT customer_id, max(order_date) AS last_order, count(DISTINCT sales_order_id) AS orders, sum(amount) AS spend
  FROM l GROUP BY customer_id
),
m AS (
  SELECT c.customer_id, s.first_name || ' ' || s.last_name AS full_name,
         CAST(date_diff('day', CAST(c.last_order AS DATE), CAST((SELECT a FROM anchor) AS DATE)) AS INTEGER)
           AS recency_days,
         CAST(c.orders AS BIGINT) AS orders, CAST(c.spend AS DECIMAL(38,2)) AS spend
  FROM c JOIN shopper s ON s.customer_id = c.customer_id
)
SELECT *, CASE WHEN spend >= 200000 THEN '1. VIP (High Value)'
               WHEN recency_days >= 70 THEN '4. Churn Risk'
               WHEN orders < 30 AND recency_days <= 30 THEN '3. Occasional'
               ELSE '2. Regular' END AS segment
FROM m
