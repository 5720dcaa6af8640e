-- The refresh's purchasing fact: unknown supplier or date become key 0.
WITH fct_purchasing AS (
  SELECT g.shipment_line_id AS purchasing_key, pl.product_id AS product_key,
         CASE WHEN po.supplier_id IN (SELECT supplier_id FROM stock_supplier) THEN po.supplier_id ELSE 0 END
           AS supplier_key,
         CASE WHEN g.actual_arrival_date >= TIMESTAMP '2020-01-01' AND g.actual_arrival_date < TIMESTAMP '2026-01-01'
              THEN CAST(strftime(g.actual_arrival_date, '%Y%m%d') AS INTEGER) ELSE 0 END AS date_key,
         pl.quantity_ordered AS qty_ordered, g.quantity_received AS qty_received,
         CAST(coalesce(date_diff('day', po.order_date, CAST(g.actual_arrival_date AS DATE)), 0) AS INTEGER)
           AS lead_time_days
  FROM goods_receipt g
  JOIN purchase_order_line pl ON pl.po_line_id = g.po_line_id
  JOIN purchase_order po ON po.purchase_order_id = pl.purchase_order_id
  WHERE pl.product_id IN (SELECT product_id FROM product)
)
SELECT * FROM fct_purchasing
