-- Rows written per gold table when the warehouse is rebuilt from the rows the silver load keeps.
WITH s_retail_store AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN store_type NOT IN ('Physical', 'Online') THEN 'store_type_enum' END, CASE WHEN length(store_name) > 100 THEN 'store_name_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM retail_store)) WHERE len(rules) = 0),
s_stock_supplier AS (SELECT * EXCLUDE (rules) FROM (SELECT *, CAST([] AS VARCHAR[]) AS rules FROM (SELECT DISTINCT * FROM stock_supplier)) WHERE len(rules) = 0),
s_product AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN category_id IS NULL THEN 'category_id_required' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END, CASE WHEN standard_cost < 0 THEN 'standard_cost_range' END, CASE WHEN length(product_name) > 100 THEN 'product_name_length' END, CASE WHEN length(sku) > 50 THEN 'sku_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM product)) WHERE len(rules) = 0),
s_inventory_balance AS (SELECT * EXCLUDE (rules) FROM (SELECT *, CAST([] AS VARCHAR[]) AS rules FROM (SELECT DISTINCT * FROM inventory_balance)) WHERE len(rules) = 0),
s_shopper AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN first_name IS NULL THEN 'first_name_required' END, CASE WHEN date_of_birth IS NULL THEN 'date_of_birth_required' END, CASE WHEN length(first_name) > 50 THEN 'first_name_length' END, CASE WHEN length(last_name) > 50 THEN 'last_name_length' END, CASE WHEN length(email) > 100 THEN 'email_length' END, CASE WHEN length(gender) > 1 THEN 'gender_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM shopper)) WHERE len(rules) = 0),
s_sales_order AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN order_status NOT IN ('Completed', 'Cancelled', 'Returned') THEN 'order_status_enum' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM sales_order)) WHERE len(rules) = 0),
s_sales_order_line AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity <= 0 THEN 'quantity_range' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END, CASE WHEN discount_amount < 0 THEN 'discount_amount_range' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM sales_order_line)) WHERE len(rules) = 0),
s_customer_return AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN return_quantity <= 0 THEN 'return_quantity_range' END, CASE WHEN length(return_reason) > 200 THEN 'return_reason_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM customer_return)) WHERE len(rules) = 0),
s_purchase_order AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN po_status NOT IN ('Pending', 'Closed', 'Cancelled') THEN 'po_status_enum' END, CASE WHEN expected_delivery_date < order_date THEN 'delivery_after_order' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM purchase_order)) WHERE len(rules) = 0),
s_purchase_order_line AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity_ordered <= 0 THEN 'quantity_ordered_range' END, CASE WHEN unit_cost < 0 THEN 'unit_cost_range' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM purchase_order_line)) WHERE len(rules) = 0),
s_goods_receipt AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN quantity_received <= 0 THEN 'quantity_received_range' END, CASE WHEN length(carrier_name) > 50 THEN 'carrier_name_length' END, CASE WHEN length(tracking_number) > 100 THEN 'tracking_number_length' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM goods_receipt)) WHERE len(rules) = 0),
s_inventory_transaction AS (SELECT * EXCLUDE (rules) FROM (SELECT *, list_sort(list_filter([CASE WHEN transaction_type NOT IN ('Sale', 'Restock', 'Return', 'Adjustment') THEN 'transaction_type_enum' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM inventory_transaction)) WHERE len(rules) = 0),
fct_sales AS (
  SELECT l.sales_order_line_id
  FROM s_sales_order_line l
  JOIN s_sales_order o ON o.sales_order_id = l.sales_order_id
  JOIN s_product p ON p.product_id = l.product_id
  WHERE o.order_date >= TIMESTAMP '2020-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
    AND o.store_id IN (SELECT store_id FROM s_retail_store)
    AND o.customer_id IN (SELECT customer_id FROM s_shopper)
),
fct_purchasing AS (
  SELECT g.shipment_line_id
  FROM s_goods_receipt g
  JOIN s_purchase_order_line pl ON pl.po_line_id = g.po_line_id
  JOIN s_purchase_order po ON po.purchase_order_id = pl.purchase_order_id
  WHERE pl.product_id IN (SELECT product_id FROM s_product)
),
fct_inventory AS (
  SELECT t.transaction_id FROM s_inventory_transaction t
  WHERE t.transaction_date >= TIMESTAMP '2020-01-01' AND t.transaction_date < TIMESTAMP '2026-01-01'
    AND t.product_id IN (SELECT product_id FROM s_product)
    AND t.store_id IN (SELECT store_id FROM s_retail_store)
)
SELECT 'dim_date' AS table_name, CAST(2192 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM s_product
UNION ALL SELECT 'dim_store', CAST(count(*) AS BIGINT) FROM s_retail_store
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM s_shopper
UNION ALL SELECT 'dim_supplier', CAST(count(*) AS BIGINT) FROM s_stock_supplier
UNION ALL SELECT 'fct_sales', CAST(count(*) AS BIGINT) FROM fct_sales
UNION ALL SELECT 'fct_purchasing', CAST(count(*) AS BIGINT) FROM fct_purchasing
UNION ALL SELECT 'fct_inventory', CAST(count(*) AS BIGINT) FROM fct_inventory
