-- Per calendar year of Completed orders: orders, units, revenue, COGS, profit, margin.
WITH lines AS (SELECT DISTINCT * FROM sales_order_line),
j AS (
  SELECT year(o.order_date) AS year, o.sales_order_id, l.quantity, l.unit_price, p.standard_cost
  FROM lines l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity * standard_cost) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(quantity * unit_price) - sum(quantity * standard_cost) AS DECIMAL(38,2)) AS profit,
       CAST(sum(quantity * unit_price) - sum(quantity * standard_cost) AS DOUBLE)
         / NULLIF(CAST(sum(quantity * unit_price) AS DOUBLE), 0) AS margin
FROM j GROUP BY year ORDER BY year
