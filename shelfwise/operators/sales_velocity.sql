-- Per store and product: units sold in the 30 days before 2026-01-01, and units per day.
SELECT o.store_id, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.quantity) / 30.0 AS daily_rate
FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
WHERE o.order_date >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY 1, 2
