-- Order headers without lines.
SELECT sales_order_id, store_id, order_date, order_status FROM sales_order o
WHERE NOT EXISTS (SELECT 1 FROM sales_order_line l WHERE l.sales_order_id = o.sales_order_id)
