-- Per store name and product name: flow sums and current stock.
SELECT s.store_name, p.product_name, CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Restock' THEN t.quantity_change END), 0) AS BIGINT) AS restocked,
       CAST(coalesce(abs(sum(CASE WHEN t.transaction_type = 'Sale' THEN t.quantity_change END)), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Return' THEN t.quantity_change END), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(CASE WHEN t.transaction_type = 'Adjustment' THEN t.quantity_change END), 0) AS BIGINT) AS adjusted,
       CAST(sum(t.quantity_change) AS BIGINT) AS current_stock
FROM (SELECT DISTINCT * FROM inventory_transaction) t JOIN product p ON p.product_id = t.product_id JOIN retail_store s ON s.store_id = t.store_id
GROUP BY 1, 2
