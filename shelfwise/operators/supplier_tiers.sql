-- Per supplier name: receipt lines, whole-day mean lead time, sample deviation and tier.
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
),
a AS (
  SELECT s.supplier_name, count(*) AS n, sum(f.lead_time_days) AS total, stddev_samp(f.lead_time_days) AS sd
  FROM fct_purchasing f JOIN stock_supplier s ON s.supplier_id = f.supplier_key GROUP BY s.supplier_name
),
b AS (SELECT *, CAST(trunc(total / n) AS INTEGER) AS mean_lead_days FROM a)
SELECT supplier_name, CAST(n AS BIGINT) AS receipt_lines, mean_lead_days, sd AS lead_stddev,
       CASE WHEN mean_lead_days <= 7 AND sd < 2 THEN 'Elite' WHEN mean_lead_days > 15 THEN 'High Risk'
            ELSE 'Standard' END AS tier
FROM b
