-- Snapshot rows whose balance differs from the ledger sum of their pair.
WITH s AS (SELECT product_id, store_id, sum(quantity_change) AS ledger_sum FROM (SELECT DISTINCT * FROM inventory_transaction) t GROUP BY 1, 2)
SELECT b.product_id, b.store_id, b.quantity_on_hand AS balance, CAST(coalesce(s.ledger_sum, 0) AS BIGINT) AS ledger_sum,
       CAST(b.quantity_on_hand - coalesce(s.ledger_sum, 0) AS BIGINT) AS variance
FROM inventory_balance b LEFT JOIN s ON s.product_id = b.product_id AND s.store_id = b.store_id
WHERE b.quantity_on_hand <> coalesce(s.ledger_sum, 0)
