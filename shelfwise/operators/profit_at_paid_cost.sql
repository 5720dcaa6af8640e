-- Completed sales costed at the latest receipt of their product at or before the sale.
WITH r AS (
  SELECT l.product_id, g.actual_arrival_date AS arrival, arg_max(l.unit_cost, g.shipment_line_id) AS unit_cost
  FROM goods_receipt g JOIN purchase_order_line l ON l.po_line_id = g.po_line_id WHERE g.quantity_received > 0 GROUP BY 1, 2
),
s AS (
  SELECT l.*, o.order_date, p.category_name, p.standard_cost
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id JOIN product p ON p.product_id = l.product_id
  WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
),
c AS (SELECT s.*, r.unit_cost AS paid FROM s ASOF LEFT JOIN r ON r.product_id = s.product_id AND s.order_date >= r.arrival)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_name,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity * standard_cost) AS DECIMAL(38,2)) AS standard_cogs,
       CAST(sum(quantity * coalesce(paid, standard_cost)) AS DECIMAL(38,2)) AS paid_cogs,
       CAST(sum(quantity * unit_price) - sum(quantity * coalesce(paid, standard_cost)) AS DECIMAL(38,2)) AS profit,
       CAST(coalesce(sum(quantity) FILTER (paid IS NULL), 0) AS BIGINT) AS unmatched_units
FROM c GROUP BY 1, 2
