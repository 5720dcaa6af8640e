-- Per category name: flow sums and returned / sold.
WITH c AS (
  SELECT p.category_name, CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Restock' THEN t.quantity_change END), 0) AS BIGINT) AS restocked,
       CAST(coalesce(abs(sum(CASE WHEN t.transaction_type = 'Sale' THEN t.quantity_change END)), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Return' THEN t.quantity_change END), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Adjustment' THEN t.quantity_change END), 0) AS BIGINT) AS adjusted
  FROM (SELECT DISTINCT * FROM inventory_transaction) t JOIN product p ON p.product_id = t.product_id GROUP BY p.category_name
)
SELECT *, CAST(returned AS DOUBLE) / NULLIF(CAST(sold AS DOUBLE), 0) AS return_ratio FROM c
