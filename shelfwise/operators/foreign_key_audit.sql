-- Per declared relationship: distinct child rows whose non-NULL key has no parent row.
SELECT 'sales_order' AS child_table, 'customer_id' AS child_column, 'shopper' AS parent_table, 'customer_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM sales_order) c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopper p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'sales_order' AS child_table, 'store_id' AS child_column, 'retail_store' AS parent_table, 'store_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM sales_order) c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_store p WHERE p.store_id = c.store_id)
UNION ALL
SELECT 'purchase_order' AS child_table, 'store_id' AS child_column, 'retail_store' AS parent_table, 'store_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM purchase_order) c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_store p WHERE p.store_id = c.store_id)
UNION ALL
SELECT 'inventory_balance' AS child_table, 'store_id' AS child_column, 'retail_store' AS parent_table, 'store_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_balance) c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_store p WHERE p.store_id = c.store_id)
UNION ALL
SELECT 'inventory_transaction' AS child_table, 'store_id' AS child_column, 'retail_store' AS parent_table, 'store_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_transaction) c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_store p WHERE p.store_id = c.store_id)
UNION ALL
SELECT 'sales_order_line' AS child_table, 'product_id' AS child_column, 'product' AS parent_table, 'product_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM sales_order_line) c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'purchase_order_line' AS child_table, 'product_id' AS child_column, 'product' AS parent_table, 'product_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM purchase_order_line) c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'inventory_balance' AS child_table, 'product_id' AS child_column, 'product' AS parent_table, 'product_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_balance) c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'inventory_transaction' AS child_table, 'product_id' AS child_column, 'product' AS parent_table, 'product_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_transaction) c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'sales_order_line' AS child_table, 'sales_order_id' AS child_column, 'sales_order' AS parent_table, 'sales_order_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM sales_order_line) c
WHERE c.sales_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order p WHERE p.sales_order_id = c.sales_order_id)
UNION ALL
SELECT 'customer_return' AS child_table, 'sales_order_line_id' AS child_column, 'sales_order_line' AS parent_table, 'sales_order_line_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM customer_return) c
WHERE c.sales_order_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order_line p WHERE p.sales_order_line_id = c.sales_order_line_id)
UNION ALL
SELECT 'inventory_transaction' AS child_table, 'reference_sales_line_id' AS child_column, 'sales_order_line' AS parent_table, 'sales_order_line_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_transaction) c
WHERE c.reference_sales_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order_line p WHERE p.sales_order_line_id = c.reference_sales_line_id)
UNION ALL
SELECT 'purchase_order' AS child_table, 'supplier_id' AS child_column, 'stock_supplier' AS parent_table, 'supplier_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM purchase_order) c
WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_supplier p WHERE p.supplier_id = c.supplier_id)
UNION ALL
SELECT 'purchase_order_line' AS child_table, 'purchase_order_id' AS child_column, 'purchase_order' AS parent_table, 'purchase_order_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM purchase_order_line) c
WHERE c.purchase_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_order p WHERE p.purchase_order_id = c.purchase_order_id)
UNION ALL
SELECT 'goods_receipt' AS child_table, 'po_line_id' AS child_column, 'purchase_order_line' AS parent_table, 'po_line_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM goods_receipt) c
WHERE c.po_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_order_line p WHERE p.po_line_id = c.po_line_id)
UNION ALL
SELECT 'inventory_transaction' AS child_table, 'reference_shipment_line_id' AS child_column, 'goods_receipt' AS parent_table, 'shipment_line_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_transaction) c
WHERE c.reference_shipment_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM goods_receipt p WHERE p.shipment_line_id = c.reference_shipment_line_id)
UNION ALL
SELECT 'inventory_transaction' AS child_table, 'reference_return_id' AS child_column, 'customer_return' AS parent_table, 'return_id' AS parent_column,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM inventory_transaction) c
WHERE c.reference_return_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_return p WHERE p.return_id = c.reference_return_id)
