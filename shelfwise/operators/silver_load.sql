-- Per raw table: rows read, replayed copies dropped, rows quarantined and rows loaded.
SELECT 'retail_store' AS table_name, CAST((SELECT count(*) FROM retail_store) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM retail_store) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_store)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN store_type NOT IN ('Physical', 'Online') THEN 'store_type_enum' END, CASE WHEN length(store_name) > 100 THEN 'store_name_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM retail_store)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN store_type NOT IN ('Physical', 'Online') THEN 'store_type_enum' END, CASE WHEN length(store_name) > 100 THEN 'store_name_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM retail_store)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'stock_supplier' AS table_name, CAST((SELECT count(*) FROM stock_supplier) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM stock_supplier) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_supplier)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, CAST([] AS VARCHAR[]) AS rules FROM (SELECT DISTINCT * FROM stock_supplier)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, CAST([] AS VARCHAR[]) AS rules FROM (SELECT DISTINCT * FROM stock_supplier)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'product' AS table_name, CAST((SELECT count(*) FROM product) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM product) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN category_id IS NULL THEN 'category_id_required' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END, CASE WHEN standard_cost < 0 THEN 'standard_cost_range' END, CASE WHEN length(product_name) > 100 THEN 'product_name_length' END, CASE WHEN length(sku) > 50 THEN 'sku_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM product)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN category_id IS NULL THEN 'category_id_required' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END, CASE WHEN standard_cost < 0 THEN 'standard_cost_range' END, CASE WHEN length(product_name) > 100 THEN 'product_name_length' END, CASE WHEN length(sku) > 50 THEN 'sku_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM product)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'inventory_balance' AS table_name, CAST((SELECT count(*) FROM inventory_balance) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM inventory_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_balance)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, CAST([] AS VARCHAR[]) AS rules FROM (SELECT DISTINCT * FROM inventory_balance)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, CAST([] AS VARCHAR[]) AS rules FROM (SELECT DISTINCT * FROM inventory_balance)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'shopper' AS table_name, CAST((SELECT count(*) FROM shopper) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM shopper) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN first_name IS NULL THEN 'first_name_required' END, CASE WHEN date_of_birth IS NULL THEN 'date_of_birth_required' END, CASE WHEN length(first_name) > 50 THEN 'first_name_length' END, CASE WHEN length(last_name) > 50 THEN 'last_name_length' END, CASE WHEN length(email) > 100 THEN 'email_length' END, CASE WHEN length(gender) > 1 THEN 'gender_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM shopper)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN first_name IS NULL THEN 'first_name_required' END, CASE WHEN date_of_birth IS NULL THEN 'date_of_birth_required' END, CASE WHEN length(first_name) > 50 THEN 'first_name_length' END, CASE WHEN length(last_name) > 50 THEN 'last_name_length' END, CASE WHEN length(email) > 100 THEN 'email_length' END, CASE WHEN length(gender) > 1 THEN 'gender_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM shopper)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'sales_order' AS table_name, CAST((SELECT count(*) FROM sales_order) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM sales_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN order_status NOT IN ('Completed', 'Cancelled', 'Returned') THEN 'order_status_enum' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM sales_order)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN order_status NOT IN ('Completed', 'Cancelled', 'Returned') THEN 'order_status_enum' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM sales_order)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'sales_order_line' AS table_name, CAST((SELECT count(*) FROM sales_order_line) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM sales_order_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_line)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity <= 0 THEN 'quantity_range' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END, CASE WHEN discount_amount < 0 THEN 'discount_amount_range' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM sales_order_line)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity <= 0 THEN 'quantity_range' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END, CASE WHEN discount_amount < 0 THEN 'discount_amount_range' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM sales_order_line)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'customer_return' AS table_name, CAST((SELECT count(*) FROM customer_return) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM customer_return) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_return)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN return_quantity <= 0 THEN 'return_quantity_range' END, CASE WHEN length(return_reason) > 200 THEN 'return_reason_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM customer_return)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN return_quantity <= 0 THEN 'return_quantity_range' END, CASE WHEN length(return_reason) > 200 THEN 'return_reason_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM customer_return)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'purchase_order' AS table_name, CAST((SELECT count(*) FROM purchase_order) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM purchase_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_order)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN po_status NOT IN ('Pending', 'Closed', 'Cancelled') THEN 'po_status_enum' END, CASE WHEN expected_delivery_date < order_date THEN 'delivery_after_order' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM purchase_order)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN po_status NOT IN ('Pending', 'Closed', 'Cancelled') THEN 'po_status_enum' END, CASE WHEN expected_delivery_date < order_date THEN 'delivery_after_order' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM purchase_order)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'purchase_order_line' AS table_name, CAST((SELECT count(*) FROM purchase_order_line) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM purchase_order_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_order_line)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity_ordered <= 0 THEN 'quantity_ordered_range' END, CASE WHEN unit_cost < 0 THEN 'unit_cost_range' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM purchase_order_line)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity_ordered <= 0 THEN 'quantity_ordered_range' END, CASE WHEN unit_cost < 0 THEN 'unit_cost_range' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM purchase_order_line)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'goods_receipt' AS table_name, CAST((SELECT count(*) FROM goods_receipt) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM goods_receipt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goods_receipt)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity_received <= 0 THEN 'quantity_received_range' END, CASE WHEN length(carrier_name) > 50 THEN 'carrier_name_length' END, CASE WHEN length(tracking_number) > 100 THEN 'tracking_number_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM goods_receipt)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity_received <= 0 THEN 'quantity_received_range' END, CASE WHEN length(carrier_name) > 50 THEN 'carrier_name_length' END, CASE WHEN length(tracking_number) > 100 THEN 'tracking_number_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM goods_receipt)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'inventory_transaction' AS table_name, CAST((SELECT count(*) FROM inventory_transaction) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM inventory_transaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_transaction)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN transaction_type NOT IN ('Sale', 'Restock', 'Return', 'Adjustment') THEN 'transaction_type_enum' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM inventory_transaction)) WHERE len(rules) > 0) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT *, list_sort(list_filter([CASE WHEN transaction_type NOT IN ('Sale', 'Restock', 'Return', 'Adjustment') THEN 'transaction_type_enum' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM inventory_transaction)) WHERE len(rules) = 0) AS BIGINT) AS rows_loaded
