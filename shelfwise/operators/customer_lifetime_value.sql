-- Orders, revenue and profit of every customer over all history.
WITH lines AS (
  SELECT DISTINCT l.sales_order_line_id, l.sales_order_id, l.product_id, l.quantity, l.unit_price FROM sales_order_line l
)
SELECT c.customer_id AS customer_key, c.first_name || ' ' || c.last_name AS full_name,
  CAST(min(o.order_date) AS DATE) AS first_order_date, CAST(max(o.order_date) AS DATE) AS last_order_date,
  CAST(date_diff('month', min(o.order_date), max(o.order_date)) AS INTEGER) AS tenure_months,
  count(DISTINCT o.sales_order_id) AS orders, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(l.quantity * (l.unit_price - p.standard_cost)) AS DECIMAL(38,2)) AS profit
FROM lines l JOIN sales_order o USING (sales_order_id) JOIN product p USING (product_id)
JOIN retail_store s USING (store_id) JOIN shopper c ON c.customer_id = o.customer_id
WHERE o.order_date >= DATE '2020-01-01' AND o.order_date < DATE '2026-01-01'
GROUP BY ALL
