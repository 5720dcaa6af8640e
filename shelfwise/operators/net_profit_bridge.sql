-- From gross sales to net profit per month and category of Completed orders.
WITH lines AS (
  SELECT DISTINCT sales_order_line_id, sales_order_id, product_id, quantity, unit_price, coalesce(discount_amount, 0) AS discount
  FROM sales_order_line
), back AS (
  SELECT sales_order_line_id, sum(return_quantity) AS units FROM customer_return GROUP BY 1
), amounts AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category_name, l.quantity * l.unit_price AS gross,
    l.quantity * l.discount AS discounts, coalesce(b.units, 0) * (l.unit_price - l.discount) AS returns,
    (l.quantity - coalesce(b.units, 0)) * p.standard_cost AS cost
  FROM lines l JOIN sales_order o USING (sales_order_id) JOIN product p USING (product_id) LEFT JOIN back b USING (sales_order_line_id)
  WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
)
SELECT month, category_name, CAST(sum(gross) AS DECIMAL(38,2)) AS gross_sales, CAST(sum(discounts) AS DECIMAL(38,2)) AS discounts,
  CAST(sum(returns) AS DECIMAL(38,2)) AS returns, CAST(sum(gross - discounts - returns) AS DECIMAL(38,2)) AS net_sales,
  CAST(sum(cost) AS DECIMAL(38,2)) AS cost, CAST(sum(gross - discounts - returns - cost) AS DECIMAL(38,2)) AS net_profit
FROM amounts GROUP BY ALL
