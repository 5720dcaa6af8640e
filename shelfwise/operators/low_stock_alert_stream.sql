-- The all-store low-stock list once the whole ledger is read: ledger sum per pair under 2000.
WITH s AS (
  SELECT store_id, product_id, sum(quantity_change) AS current_stock
  FROM (SELECT DISTINCT * FROM inventory_transaction) t
  WHERE product_id IN (SELECT product_id FROM product) AND store_id IN (SELECT store_id FROM retail_store)
  GROUP BY 1, 2
)
SELECT store_id, product_id, CAST(current_stock AS BIGINT) AS current_stock,
       CASE WHEN current_stock <= 100 THEN 'Critical' WHEN current_stock <= 500 THEN 'Urgent'
            ELSE 'Restock Needed' END AS stock_status
FROM s WHERE current_stock < 2000
