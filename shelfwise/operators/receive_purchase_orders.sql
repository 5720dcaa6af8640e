-- Receive the replenishment lines in full on their expected date.
SELECT b.store_id, b.product_id, 'Restock Express' AS carrier_name,
       CAST(DATE '2026-01-08' AS TIMESTAMP) AS actual_arrival_date, 20 AS quantity_received
FROM inventory_balance b JOIN product p ON p.product_id = b.product_id WHERE b.quantity_on_hand < 5
