-- Per store name and city: revenue and its percentage share of all revenue.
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
),
s AS (
  SELECT d.store_name, d.city, sum(f.quantity * f.unit_price) AS revenue
  FROM fct_sales f JOIN retail_store d ON d.store_id = f.store_key GROUP BY 1, 2
)
SELECT store_name, city, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(round(CAST(revenue * 100 AS DECIMAL(38,6)) / (SELECT sum(revenue) FROM s), 2) AS DECIMAL(18,2)) AS share
FROM s
