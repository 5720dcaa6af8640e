-- Per primary or unique key, over all rows as delivered: duplicated values and surplus rows.
SELECT 'retail_store' AS table_name, 'store_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT store_id, count(*) AS n FROM retail_store WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1) d
UNION ALL
SELECT 'stock_supplier' AS table_name, 'supplier_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT supplier_id, count(*) AS n FROM stock_supplier WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1) d
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT product_id, count(*) AS n FROM product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d
UNION ALL
SELECT 'inventory_balance' AS table_name, 'inventory_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT inventory_id, count(*) AS n FROM inventory_balance WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1) d
UNION ALL
SELECT 'shopper' AS table_name, 'customer_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT customer_id, count(*) AS n FROM shopper WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) d
UNION ALL
SELECT 'sales_order' AS table_name, 'sales_order_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT sales_order_id, count(*) AS n FROM sales_order WHERE sales_order_id IS NOT NULL GROUP BY sales_order_id HAVING count(*) > 1) d
UNION ALL
SELECT 'sales_order_line' AS table_name, 'sales_order_line_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT sales_order_line_id, count(*) AS n FROM sales_order_line WHERE sales_order_line_id IS NOT NULL GROUP BY sales_order_line_id HAVING count(*) > 1) d
UNION ALL
SELECT 'customer_return' AS table_name, 'return_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT return_id, count(*) AS n FROM customer_return WHERE return_id IS NOT NULL GROUP BY return_id HAVING count(*) > 1) d
UNION ALL
SELECT 'purchase_order' AS table_name, 'purchase_order_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT purchase_order_id, count(*) AS n FROM purchase_order WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id HAVING count(*) > 1) d
UNION ALL
SELECT 'purchase_order_line' AS table_name, 'po_line_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT po_line_id, count(*) AS n FROM purchase_order_line WHERE po_line_id IS NOT NULL GROUP BY po_line_id HAVING count(*) > 1) d
UNION ALL
SELECT 'goods_receipt' AS table_name, 'shipment_line_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT shipment_line_id, count(*) AS n FROM goods_receipt WHERE shipment_line_id IS NOT NULL GROUP BY shipment_line_id HAVING count(*) > 1) d
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'transaction_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT transaction_id, count(*) AS n FROM inventory_transaction WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1) d
UNION ALL
SELECT 'shopper' AS table_name, 'email' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT email, count(*) AS n FROM shopper WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) d
UNION ALL
SELECT 'product' AS table_name, 'sku' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT sku, count(*) AS n FROM product WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1) d
UNION ALL
SELECT 'inventory_balance' AS table_name, 'product_id,store_id' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT product_id, store_id, count(*) AS n FROM inventory_balance WHERE product_id IS NOT NULL AND store_id IS NOT NULL GROUP BY product_id, store_id HAVING count(*) > 1) d
