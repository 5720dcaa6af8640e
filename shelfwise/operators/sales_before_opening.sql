-- Orders dated strictly before their store opened.
SELECT o.sales_order_id, o.order_date, s.store_name, s.opened_date
FROM sales_order o JOIN retail_store s ON s.store_id = o.store_id
WHERE CAST(o.order_date AS DATE) < s.opened_date
