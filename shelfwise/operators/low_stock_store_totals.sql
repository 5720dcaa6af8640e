-- The one-store low-stock report with a subtotal per category and a grand total.
WITH d AS (
WITH fct_inventory AS (
  SELECT t.transaction_id AS inventory_key, t.product_id AS product_key, t.store_id AS store_key,
         CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key, t.quantity_change, t.transaction_type
  FROM (SELECT DISTINCT * FROM inventory_transaction) t
  WHERE t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01'
    AND t.product_id IN (SELECT product_id FROM product)
    AND t.store_id IN (SELECT store_id FROM retail_store)
),
b AS (
  SELECT s.store_name, p.category_name, p.product_name, p.sku, sum(f.quantity_change) AS current_stock
  FROM fct_inventory f JOIN retail_store s ON s.store_id = f.store_key JOIN product p ON p.product_id = f.product_key
  WHERE s.store_name = 'Web Shop' GROUP BY 1, 2, 3, 4
)
SELECT store_name, category_name, product_name, sku, CAST(current_stock AS BIGINT) AS current_stock,
       CASE WHEN current_stock <= 0 THEN 'Critical - Out of Stock' WHEN current_stock <= 100 THEN 'Urgent Reorder'
            ELSE 'Low Stock' END AS stock_status
FROM b WHERE current_stock < 150
),
t AS (
  SELECT category_name, CAST(sum(current_stock) AS BIGINT) AS current_stock, GROUPING(category_name) AS g
  FROM d GROUP BY GROUPING SETS ((category_name), ())
)
SELECT 'detail' AS level, category_name, product_name, sku, current_stock, stock_status FROM d
UNION ALL
SELECT CASE WHEN g = 0 THEN 'category' ELSE 'total' END, category_name, NULL, NULL, current_stock, NULL FROM t
