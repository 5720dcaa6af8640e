-- Orders whose successful payments differ from the gross total of their lines.
WITH amounts AS (
  SELECT sales_order_id, quantity * unit_price AS due, 0 AS paid, 0 AS good, 0 AS bad FROM (SELECT DISTINCT * FROM sales_order_line)
  UNION ALL
  SELECT sales_order_id, 0, CASE WHEN payment_status = 'Success' THEN payment_amount ELSE 0 END,
         CAST(payment_status = 'Success' AS INT), CAST(payment_status = 'Failed' AS INT) FROM payment
), totals AS (
  SELECT a.sales_order_id, any_value(o.order_status) AS order_status,
         coalesce(sum(CASE WHEN o.order_status = 'Cancelled' THEN 0 ELSE due END), 0) AS due, coalesce(sum(paid), 0) AS paid,
         coalesce(sum(good), 0) AS good, coalesce(sum(bad), 0) AS bad
  FROM amounts a LEFT JOIN sales_order o ON o.sales_order_id = a.sales_order_id
  WHERE a.sales_order_id IS NOT NULL GROUP BY 1
)
SELECT sales_order_id, order_status, due, paid, paid - due AS difference, good AS successful_payments, bad AS failed_payments
FROM totals WHERE due <> paid
