-- Restock movements for receipts of existing PO lines and POs.
SELECT g.shipment_line_id AS reference_shipment_line_id, pl.product_id, po.store_id,
       g.actual_arrival_date AS transaction_date, 'Restock' AS transaction_type, g.quantity_received AS quantity_change
FROM goods_receipt g
JOIN purchase_order_line pl ON pl.po_line_id = g.po_line_id
JOIN purchase_order po ON po.purchase_order_id = pl.purchase_order_id
