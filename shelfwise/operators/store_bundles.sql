-- Laptops lines paired with Cables & Chargers lines of one customer and day.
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
x AS (
  SELECT f.customer_key, f.date_key, s.store_name, p.product_name, p.category_name
  FROM fct_sales f JOIN product p ON p.product_id = f.product_key JOIN retail_store s ON s.store_id = f.store_key
),
pairs AS (
  SELECT a.store_name, a.product_name AS lead_product, b.product_name AS attached_product, count(*) AS pair_count
  FROM x a JOIN x b ON a.customer_key = b.customer_key AND a.date_key = b.date_key
  WHERE a.category_name = 'Laptops' AND b.category_name = 'Cables & Chargers'
  GROUP BY 1, 2, 3
)
SELECT store_name, lead_product, attached_product, CAST(pair_count AS BIGINT) AS pair_count,
       pair_count / sum(pair_count) OVER (PARTITION BY store_name, lead_product) AS share
FROM pairs
