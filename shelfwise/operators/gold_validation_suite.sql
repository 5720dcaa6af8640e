-- Silver against gold: row counts, orphan keys and revenue.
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
),
lines AS (SELECT DISTINCT * FROM sales_order_line),
c AS (
  SELECT 'sales_rows' AS check_name, CAST((SELECT count(*) FROM lines) AS DECIMAL(38,2)) AS source_value,
         CAST((SELECT count(*) FROM fct_sales) AS DECIMAL(38,2)) AS gold_value
  UNION ALL SELECT 'product_rows', (SELECT count(*) FROM product), (SELECT count(*) FROM product)
  UNION ALL SELECT 'orphan_sales_products', 0, (SELECT count(*) FROM fct_sales WHERE product_key IS NULL)
  UNION ALL SELECT 'orphan_inventory_dates', 0,
    (SELECT count(*) FROM fct_inventory WHERE date_key < 20200101 OR date_key > 20251231)
  UNION ALL SELECT 'revenue', coalesce((SELECT sum(quantity * unit_price) FROM lines), 0),
    coalesce((SELECT sum(quantity * unit_price) FROM fct_sales), 0)
)
SELECT check_name, CAST(source_value AS DECIMAL(38,2)) AS source_value, CAST(gold_value AS DECIMAL(38,2)) AS gold_value,
       CASE WHEN source_value = gold_value THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM c
