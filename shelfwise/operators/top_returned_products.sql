-- The twenty product groups with the highest ledger return rate among those with more than 20 sold.
WITH g AS (
  SELECT p.product_name, p.brand, p.unit_price, CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Restock' THEN t.quantity_change END), 0) AS BIGINT) AS restocked,
       CAST(coalesce(abs(sum(CASE WHEN t.transaction_type = 'Sale' THEN t.quantity_change END)), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Return' THEN t.quantity_change END), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Adjustment' THEN t.quantity_change END), 0) AS BIGINT) AS adjusted
  FROM (SELECT DISTINCT * FROM inventory_transaction) t JOIN product p ON p.product_id = t.product_id GROUP BY 1, 2, 3
)
SELECT product_name, brand, unit_price, sold, returned,
       CAST(returned AS DOUBLE) / NULLIF(CAST(sold AS DOUBLE), 0) AS return_rate,
       CAST(returned * unit_price AS DECIMAL(38,2)) AS refund_value
FROM g WHERE sold > 20
ORDER BY return_rate DESC NULLS LAST, product_name, brand NULLS FIRST, unit_price LIMIT 20
