-- The whole ledger applied to the snapshot as one batch.
WITH s AS (SELECT product_id, store_id, sum(quantity_change) AS delta FROM (SELECT DISTINCT * FROM inventory_transaction) t GROUP BY 1, 2)
SELECT coalesce(b.product_id, s.product_id) AS product_id, coalesce(b.store_id, s.store_id) AS store_id,
       CAST(coalesce(b.quantity_on_hand, 0) + coalesce(s.delta, 0) AS BIGINT) AS quantity_on_hand,
       CASE WHEN s.product_id IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE b.last_updated END AS last_updated
FROM inventory_balance b FULL JOIN s ON s.product_id = b.product_id AND s.store_id = b.store_id
