-- Sales lines whose total returned quantity exceeds the quantity sold.
WITH r AS (SELECT sales_order_line_id, sum(return_quantity) AS returned, count(*) AS returns
           FROM customer_return GROUP BY 1)
SELECT l.sales_order_line_id, l.quantity, CAST(r.returned AS BIGINT) AS returned, CAST(r.returns AS BIGINT) AS returns
FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN r ON r.sales_order_line_id = l.sales_order_line_id
WHERE r.returned > l.quantity
