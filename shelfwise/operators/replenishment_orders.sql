-- Reorder 20 units of every product a store holds fewer than 5 of.
SELECT b.store_id, b.product_id, CAST(1 AS BIGINT) AS supplier_id, DATE '2026-01-01' AS order_date,
       DATE '2026-01-08' AS expected_delivery_date, 'Closed' AS po_status, 20 AS quantity_ordered,
       p.standard_cost AS unit_cost
FROM inventory_balance b JOIN product p ON p.product_id = b.product_id WHERE b.quantity_on_hand < 5
