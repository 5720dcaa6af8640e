-- Five headline figures.
WITH fct_sales AS (
  SELECT l.sales_order_line_id AS sales_line_key, l.sales_order_id, l.product_id AS product_key,
         o.store_id AS store_key, o.customer_id AS customer_key,
         CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
         l.quantity, l.unit_price, p.standard_cost, l.discount_amount,
         CAST(coalesce(r.returned, 0) AS BIGINT) AS return_quantity
  FROM (SELECT DISTINCT * FROM sales_order_line) l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  LEFT JOIN (SELECT sales_order_line_id, sum(return_quantity) AS returned FROM customer_return GROUP BY 1) r
    ON r.sales_order_line_id = l.sales_order_line_id
  WHERE o.order_date >= TIMESTAMP '2020-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
    AND o.store_id IN (SELECT store_id FROM retail_store)
    AND o.customer_id IN (SELECT customer_id FROM shopper)
), fct_inventory AS (
  SELECT t.transaction_id AS inventory_key, t.product_id AS product_key, t.store_id AS store_key,
         CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key, t.quantity_change, t.transaction_type
  FROM (SELECT DISTINCT * FROM inventory_transaction) t
  WHERE t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01'
    AND t.product_id IN (SELECT product_id FROM product)
    AND t.store_id IN (SELECT store_id FROM retail_store)
), fct_purchasing AS (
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
s AS (SELECT sum(quantity * unit_price) AS revenue, sum(quantity * standard_cost) AS cogs FROM fct_sales)
SELECT '1. Total Revenue' AS metric, CAST(revenue AS DOUBLE) AS value FROM s
UNION ALL SELECT '2. Total COGS', CAST(cogs AS DOUBLE) FROM s
UNION ALL SELECT '3. Gross Profit', CAST(revenue - cogs AS DOUBLE) FROM s
UNION ALL SELECT '4. Current Stock (Units)', CAST(sum(quantity_change) AS DOUBLE) FROM fct_inventory
UNION ALL SELECT '5. Avg Lead Time (Days)', avg(CAST(lead_time_days AS DOUBLE)) FROM fct_purchasing
