-- The strict purchasing fact: receipts whose PO line, PO, product and supplier exist, in the calendar.
SELECT g.shipment_line_id AS purchasing_key, pl.product_id AS product_key, po.supplier_id AS supplier_key,
       CAST(strftime(g.actual_arrival_date, '%Y%m%d') AS INTEGER) AS date_key,
       pl.quantity_ordered AS qty_ordered, g.quantity_received AS qty_received,
       CAST(date_diff('day', po.order_date, CAST(g.actual_arrival_date AS DATE)) AS INTEGER) AS lead_time_days
FROM goods_receipt g
JOIN purchase_order_line pl ON pl.po_line_id = g.po_line_id
JOIN purchase_order po ON po.purchase_order_id = pl.purchase_order_id
JOIN product p ON p.product_id = pl.product_id
JOIN stock_supplier s ON s.supplier_id = po.supplier_id
WHERE g.actual_arrival_date >= TIMESTAMP '2020-01-01' AND g.actual_arrival_date < TIMESTAMP '2026-01-01'
