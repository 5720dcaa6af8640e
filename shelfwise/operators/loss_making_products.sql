-- Per product name: lines sold below cost after the per-unit discount.
WITH l AS (
  SELECT p.product_name, l.quantity, l.unit_price - coalesce(l.discount_amount, 0) AS net, p.standard_cost
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN product p ON p.product_id = l.product_id
)
SELECT product_name, CAST(count(*) AS BIGINT) AS loss_lines, avg(CAST(net AS DOUBLE)) AS avg_net_price,
       max(standard_cost) AS max_cost, avg(CAST(net - standard_cost AS DOUBLE)) AS avg_unit_margin,
       CAST(sum(quantity * (net - standard_cost)) AS DECIMAL(38,2)) AS total_margin
FROM l WHERE net < standard_cost GROUP BY product_name
