-- Per store name: units lost through downward adjustments and their value at standard cost.
SELECT s.store_name,
       CAST(sum(CASE WHEN t.quantity_change < 0 THEN -t.quantity_change ELSE 0 END) AS BIGINT) AS units_lost,
       CAST(sum(CASE WHEN t.quantity_change < 0 THEN t.quantity_change * p.standard_cost ELSE 0 END) AS DECIMAL(38,2))
         AS value_lost
FROM (SELECT DISTINCT * FROM inventory_transaction) t JOIN product p ON p.product_id = t.product_id JOIN retail_store s ON s.store_id = t.store_id
WHERE t.transaction_type = 'Adjustment' GROUP BY s.store_name
