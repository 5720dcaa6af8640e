-- Snapshot rows with stock on hand, with list price.
SELECT b.store_id, b.product_id, b.quantity_on_hand, p.unit_price
FROM inventory_balance b JOIN product p ON p.product_id = b.product_id WHERE b.quantity_on_hand > 0
