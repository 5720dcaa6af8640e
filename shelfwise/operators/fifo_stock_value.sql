-- Stock on hand valued at the prices of the latest receipts that cover it.
WITH r AS (
  SELECT o.store_id, l.product_id, l.unit_cost, g.quantity_received AS units, g.actual_arrival_date AS arrival, g.shipment_line_id
  FROM goods_receipt g JOIN purchase_order_line l ON l.po_line_id = g.po_line_id
  JOIN purchase_order o ON o.purchase_order_id = l.purchase_order_id WHERE g.quantity_received > 0
),
s AS (
  SELECT b.inventory_id, b.store_id, b.product_id, b.quantity_on_hand AS on_hand, r.unit_cost, r.arrival,
         greatest(0, least(r.units, b.quantity_on_hand - coalesce(sum(r.units) OVER (
           PARTITION BY b.inventory_id ORDER BY r.arrival DESC, r.shipment_line_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS taken
  FROM inventory_balance b LEFT JOIN r ON r.store_id = b.store_id AND r.product_id = b.product_id
  WHERE b.quantity_on_hand > 0
)
SELECT inventory_id, store_id, product_id, on_hand, CAST(coalesce(sum(taken) FILTER (unit_cost IS NOT NULL), 0) AS BIGINT) AS costed_units,
       CAST(on_hand - coalesce(sum(taken) FILTER (unit_cost IS NOT NULL), 0) AS BIGINT) AS uncosted_units,
       CAST(coalesce(sum(taken * unit_cost), 0) AS DECIMAL(38,2)) AS stock_value,
       CAST(min(arrival) FILTER (taken > 0 AND unit_cost IS NOT NULL) AS DATE) AS oldest_arrival
FROM s GROUP BY inventory_id, store_id, product_id, on_hand
