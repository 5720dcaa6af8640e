-- Low-stock report for every store name: ledger balance under 2000.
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
  GROUP BY 1, 2, 3, 4
)
SELECT store_name, category_name, product_name, sku, CAST(current_stock AS BIGINT) AS current_stock,
       CASE WHEN current_stock <= 100 THEN 'Critical' WHEN current_stock <= 500 THEN 'Urgent'
            ELSE 'Restock Needed' END AS stock_status
FROM b WHERE current_stock < 2000
