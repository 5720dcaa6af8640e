-- Sale movements for distinct lines of existing orders.
SELECT l.sales_order_line_id AS reference_sales_line_id, l.product_id, o.store_id, o.order_date AS transaction_date,
       'Sale' AS transaction_type, CAST(-l.quantity AS INTEGER) AS quantity_change
FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
