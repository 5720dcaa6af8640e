-- Per year and quarter of Completed orders: revenue, running totals, revenue four rows back, growth.
WITH lines AS (SELECT DISTINCT * FROM sales_order_line),
q AS (
  SELECT year(o.order_date) AS year, quarter(o.order_date) AS quarter,
         sum(l.quantity * l.unit_price) AS revenue,
         sum(l.quantity * l.unit_price) - sum(l.quantity * p.standard_cost) AS profit
  FROM lines l
  JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
  GROUP BY 1, 2
),
w AS (
  SELECT *, sum(revenue) OVER (PARTITION BY year ORDER BY quarter) AS ytd_revenue,
         sum(profit) OVER (PARTITION BY year ORDER BY quarter) AS ytd_profit,
         lag(revenue, 4) OVER (ORDER BY year, quarter) AS prior_revenue
  FROM q
)
SELECT CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(ytd_revenue AS DECIMAL(38,2)) AS ytd_revenue,
       CAST(prior_revenue AS DECIMAL(38,2)) AS prior_revenue,
       CAST(revenue - prior_revenue AS DOUBLE) / NULLIF(CAST(prior_revenue AS DOUBLE), 0) AS growth,
       CAST(profit AS DECIMAL(38,2)) AS profit, CAST(ytd_profit AS DECIMAL(38,2)) AS ytd_profit,
       CAST(profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin
FROM w ORDER BY year, quarter
