-- The inventory movement fact.
WITH fct_inventory AS (
  SELECT t.transaction_id AS inventory_key, t.product_id AS product_key, t.store_id AS store_key,
         CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key, t.quantity_change, t.transaction_type
  FROM (SELECT DISTINCT * FROM inventory_transaction) t
  WHERE t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01'
    AND t.product_id IN (SELECT product_id FROM product)
    AND t.store_id IN (SELECT store_id FROM retail_store)
)
SELECT * FROM fct_inventory
