-- Per movement type as written: movements and net quantity.
SELECT transaction_type, CAST(count(*) AS BIGINT) AS movements, CAST(sum(quantity_change) AS BIGINT) AS net_quantity
FROM (SELECT DISTINCT * FROM inventory_transaction) t GROUP BY transaction_type
