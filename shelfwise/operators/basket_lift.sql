-- Per ordered product pair bought together: orders with both, support, confidence and lift.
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
b AS (SELECT DISTINCT sales_order_id, product_key FROM fct_sales),
n AS (SELECT product_key, count(*) AS orders FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT sales_order_id) AS total FROM fct_sales),
p AS (
  SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_with_both
  FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_key <> y.product_key GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, CAST(p.orders_with_both AS BIGINT) AS orders_with_both,
       p.orders_with_both / t.total AS support,
       p.orders_with_both / na.orders AS confidence,
       (p.orders_with_both / na.orders) / (nb.orders / t.total) AS lift
FROM p JOIN n na ON na.product_key = p.product_a JOIN n nb ON nb.product_key = p.product_b, t
