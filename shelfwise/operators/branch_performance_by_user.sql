-- Every user's stores with the sales and stock figures of each store.
WITH facts AS (
  SELECT o.store_id, l.sales_order_id, l.quantity, l.unit_price, p.standard_cost
  FROM (SELECT DISTINCT * FROM sales_order_line) l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  WHERE o.order_date >= TIMESTAMP '2020-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
    AND o.customer_id IN (SELECT customer_id FROM shopper)
)
SELECT a.user_email, a.store_id, s.store_name,
  (SELECT count(DISTINCT l.sales_order_id) FROM facts l WHERE l.store_id = a.store_id) AS orders,
  (SELECT coalesce(sum(quantity * unit_price), 0) FROM facts l WHERE l.store_id = a.store_id) AS revenue,
  (SELECT coalesce(sum(quantity * unit_price - quantity * standard_cost), 0) FROM facts l WHERE l.store_id = a.store_id) AS profit,
  (SELECT coalesce(sum(quantity_change), 0) FROM (SELECT DISTINCT * FROM inventory_transaction) t
   WHERE t.store_id = a.store_id AND t.product_id IN (SELECT product_id FROM product)
     AND t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01') AS stock_units
FROM (SELECT DISTINCT user_email, store_id FROM store_access) a JOIN retail_store s ON s.store_id = a.store_id
