-- Distinct customers of every roll-up of store, month and category.
WITH fct AS (
  SELECT o.store_id AS store_key, CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category_name, o.customer_id
  FROM sales_order_line l JOIN sales_order o ON o.sales_order_id = l.sales_order_id JOIN product p ON p.product_id = l.product_id
  WHERE o.order_date >= TIMESTAMP '2020-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
    AND o.store_id IN (SELECT store_id FROM retail_store) AND o.customer_id IN (SELECT customer_id FROM shopper)
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(store_key) = 0 THEN 'store' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
         CASE WHEN grouping(category_name) = 0 THEN 'category' END), ''), 'all') AS level,
       store_key, month, category_name, count(DISTINCT customer_id) AS customers
FROM fct GROUP BY CUBE (store_key, month, category_name) HAVING count(*) > 0
