-- One successful card payment per order with lines.
SELECT o.sales_order_id, o.order_date AS payment_date, 'Credit Card' AS payment_method,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS payment_amount, 'Success' AS payment_status
FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
GROUP BY o.sales_order_id, o.order_date
