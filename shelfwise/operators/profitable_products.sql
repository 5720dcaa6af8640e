-- Per product name: discounted lines sold above cost.
WITH l AS (
  SELECT p.product_name, l.unit_price - l.discount_amount AS net, p.standard_cost
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN product p ON p.product_id = l.product_id
  WHERE l.discount_amount IS NOT NULL
)
SELECT product_name, avg(CAST(net AS DOUBLE)) AS avg_net_price, max(standard_cost) AS max_cost,
       avg(CAST(net - standard_cost AS DOUBLE)) AS avg_unit_profit
FROM l WHERE net > standard_cost GROUP BY product_name
