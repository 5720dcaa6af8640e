-- Per snapshot row: on-hand, daily rate, days until stockout and status.
WITH v AS (
  SELECT o.store_id, l.product_id, sum(l.quantity) AS units, sum(l.quantity) / 30.0 AS rate
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  WHERE o.order_date >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY 1, 2
),
r AS (
  SELECT b.store_id, b.product_id, b.quantity_on_hand AS on_hand, v.rate,
         CAST(b.quantity_on_hand * 30 AS DOUBLE) / NULLIF(CAST(v.units AS DOUBLE), 0) AS cover
  FROM inventory_balance b LEFT JOIN v ON v.store_id = b.store_id AND v.product_id = b.product_id
)
SELECT store_id, product_id, on_hand, coalesce(rate, 0.0) AS daily_rate,
       CAST(CASE WHEN on_hand < 0 THEN 0 WHEN rate IS NULL OR rate = 0 THEN 999 ELSE trunc(cover) END AS INTEGER) AS days_to_stockout,
       CASE WHEN on_hand < 0 THEN 'DATA ERROR (Negative Stock)'
            WHEN on_hand = 0 THEN 'OUT OF STOCK'
            WHEN cover < 7 THEN 'CRITICAL (High Velocity)'
            WHEN on_hand < 150 THEN 'Restock Needed (Low Qty)'
            WHEN cover > 365 OR (rate = 0 AND on_hand > 10) THEN 'Dead Stock (> 1 Year)'
            ELSE 'Healthy' END AS status
FROM r
