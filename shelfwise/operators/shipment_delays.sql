-- Per supplier, shipment and PO: days late, ordered, received and shortfall, late or short only.
WITH a AS (
  SELECT s.supplier_name, g.shipment_id, po.purchase_order_id,
         max(date_diff('day', po.expected_delivery_date, CAST(g.actual_arrival_date AS DATE))) AS days_late,
         sum(pl.quantity_ordered) AS ordered, sum(g.quantity_received) AS received
  FROM goods_receipt g
  JOIN purchase_order_line pl ON pl.po_line_id = g.po_line_id
  JOIN purchase_order po ON po.purchase_order_id = pl.purchase_order_id
  JOIN stock_supplier s ON s.supplier_id = po.supplier_id
  GROUP BY 1, 2, 3
)
SELECT supplier_name, shipment_id, purchase_order_id, CAST(days_late AS INTEGER) AS days_late,
       CAST(ordered AS BIGINT) AS ordered, CAST(received AS BIGINT) AS received,
       CAST(ordered - received AS BIGINT) AS shortfall,
       CASE WHEN days_late > 7 THEN 'Critical Delay' WHEN days_late > 0 THEN 'Minor Delay' ELSE 'On Time' END AS status
FROM a WHERE days_late > 0 OR ordered - received > 0
