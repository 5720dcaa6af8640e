-- First fifty lead product and attached name pairs by lead name: line pairs and rate.
WITH l AS (
  SELECT l.sales_order_line_id, l.sales_order_id, l.product_id, p.product_name
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN product p ON p.product_id = l.product_id
),
pairs AS (
  SELECT a.product_id AS lead_product_id, a.product_name AS lead_product_name,
         b.product_name AS attached_product_name, count(*) AS pair_count
  FROM l a JOIN l b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2, 3
),
n AS (SELECT product_id, count(*) AS lead_lines FROM l GROUP BY 1)
SELECT lead_product_id, lead_product_name, attached_product_name, CAST(pair_count AS BIGINT) AS pair_count,
       pair_count / n.lead_lines AS attach_rate
FROM pairs JOIN n ON n.product_id = pairs.lead_product_id
ORDER BY lead_product_name, pair_count DESC, lead_product_id, attached_product_name LIMIT 50
