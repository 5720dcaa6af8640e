-- Per category name: lines, units sold, units returned, lines with a return, unit return rate.
WITH r AS (SELECT sales_order_line_id, sum(return_quantity) AS returned FROM customer_return GROUP BY 1),
l AS (
  SELECT p.category_name, l.quantity, r.returned
  FROM (SELECT DISTINCT * FROM sales_order_line) l
  JOIN product p ON p.product_id = l.product_id
  LEFT JOIN r ON r.sales_order_line_id = l.sales_order_line_id
)
SELECT category_name, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(coalesce(returned, 0)) AS BIGINT) AS units_returned,
       CAST(count(returned) AS BIGINT) AS returned_lines,
       CAST(sum(coalesce(returned, 0)) AS DOUBLE) / NULLIF(CAST(sum(quantity) AS DOUBLE), 0) AS return_rate
FROM l GROUP BY category_name
