-- Per column of every raw table: type as read, null count, longest text value and declared length limit.
SELECT 'retail_store' AS table_name, 'store_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_id) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_id)) = 'VARCHAR' THEN CAST(max(length(CAST(store_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'store_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_name) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_name)) = 'VARCHAR' THEN CAST(max(length(CAST(store_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(100 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(store_name) > 100) AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'store_type' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_type) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_type) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_type)) = 'VARCHAR' THEN CAST(max(length(CAST(store_type AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'state' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(state) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(state) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(state)) = 'VARCHAR' THEN CAST(max(length(CAST(state AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'city' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(city) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(city) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(city)) = 'VARCHAR' THEN CAST(max(length(CAST(city AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'opened_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(opened_date) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(opened_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(opened_date)) = 'VARCHAR' THEN CAST(max(length(CAST(opened_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'is_active' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(is_active) AS t FROM retail_store LIMIT 1)) AS data_type,
       CAST(count(*) - count(is_active) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(is_active)) = 'VARCHAR' THEN CAST(max(length(CAST(is_active AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM retail_store
UNION ALL
SELECT 'stock_supplier' AS table_name, 'supplier_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(supplier_id) AS t FROM stock_supplier LIMIT 1)) AS data_type,
       CAST(count(*) - count(supplier_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(supplier_id)) = 'VARCHAR' THEN CAST(max(length(CAST(supplier_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM stock_supplier
UNION ALL
SELECT 'stock_supplier' AS table_name, 'supplier_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(supplier_name) AS t FROM stock_supplier LIMIT 1)) AS data_type,
       CAST(count(*) - count(supplier_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(supplier_name)) = 'VARCHAR' THEN CAST(max(length(CAST(supplier_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM stock_supplier
UNION ALL
SELECT 'stock_supplier' AS table_name, 'contact_person' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(contact_person) AS t FROM stock_supplier LIMIT 1)) AS data_type,
       CAST(count(*) - count(contact_person) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(contact_person)) = 'VARCHAR' THEN CAST(max(length(CAST(contact_person AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM stock_supplier
UNION ALL
SELECT 'stock_supplier' AS table_name, 'email' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(email) AS t FROM stock_supplier LIMIT 1)) AS data_type,
       CAST(count(*) - count(email) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(email)) = 'VARCHAR' THEN CAST(max(length(CAST(email AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM stock_supplier
UNION ALL
SELECT 'stock_supplier' AS table_name, 'phone_number' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(phone_number) AS t FROM stock_supplier LIMIT 1)) AS data_type,
       CAST(count(*) - count(phone_number) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(phone_number)) = 'VARCHAR' THEN CAST(max(length(CAST(phone_number AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM stock_supplier
UNION ALL
SELECT 'stock_supplier' AS table_name, 'is_active' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(is_active) AS t FROM stock_supplier LIMIT 1)) AS data_type,
       CAST(count(*) - count(is_active) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(is_active)) = 'VARCHAR' THEN CAST(max(length(CAST(is_active AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM stock_supplier
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(product_id) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(product_id)) = 'VARCHAR' THEN CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'sku' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(sku) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(sku) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(sku)) = 'VARCHAR' THEN CAST(max(length(CAST(sku AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(50 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(sku) > 50) AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(product_name) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(product_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(product_name)) = 'VARCHAR' THEN CAST(max(length(CAST(product_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(100 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(product_name) > 100) AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'category_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(category_id) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(category_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(category_id)) = 'VARCHAR' THEN CAST(max(length(CAST(category_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'category_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(category_name) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(category_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(category_name)) = 'VARCHAR' THEN CAST(max(length(CAST(category_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'parent_category_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(parent_category_name) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(parent_category_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(parent_category_name)) = 'VARCHAR' THEN CAST(max(length(CAST(parent_category_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'brand' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(brand) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(brand) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(brand)) = 'VARCHAR' THEN CAST(max(length(CAST(brand AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'unit_price' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(unit_price) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(unit_price) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(unit_price)) = 'VARCHAR' THEN CAST(max(length(CAST(unit_price AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'standard_cost' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(standard_cost) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(standard_cost) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(standard_cost)) = 'VARCHAR' THEN CAST(max(length(CAST(standard_cost AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'created_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(created_date) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(created_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(created_date)) = 'VARCHAR' THEN CAST(max(length(CAST(created_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'product' AS table_name, 'is_discontinued' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(is_discontinued) AS t FROM product LIMIT 1)) AS data_type,
       CAST(count(*) - count(is_discontinued) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(is_discontinued)) = 'VARCHAR' THEN CAST(max(length(CAST(is_discontinued AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM product
UNION ALL
SELECT 'inventory_balance' AS table_name, 'inventory_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(inventory_id) AS t FROM inventory_balance LIMIT 1)) AS data_type,
       CAST(count(*) - count(inventory_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(inventory_id)) = 'VARCHAR' THEN CAST(max(length(CAST(inventory_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_balance
UNION ALL
SELECT 'inventory_balance' AS table_name, 'product_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(product_id) AS t FROM inventory_balance LIMIT 1)) AS data_type,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(product_id)) = 'VARCHAR' THEN CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_balance
UNION ALL
SELECT 'inventory_balance' AS table_name, 'store_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_id) AS t FROM inventory_balance LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_id)) = 'VARCHAR' THEN CAST(max(length(CAST(store_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_balance
UNION ALL
SELECT 'inventory_balance' AS table_name, 'quantity_on_hand' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(quantity_on_hand) AS t FROM inventory_balance LIMIT 1)) AS data_type,
       CAST(count(*) - count(quantity_on_hand) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(quantity_on_hand)) = 'VARCHAR' THEN CAST(max(length(CAST(quantity_on_hand AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_balance
UNION ALL
SELECT 'inventory_balance' AS table_name, 'last_updated' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(last_updated) AS t FROM inventory_balance LIMIT 1)) AS data_type,
       CAST(count(*) - count(last_updated) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(last_updated)) = 'VARCHAR' THEN CAST(max(length(CAST(last_updated AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_balance
UNION ALL
SELECT 'shopper' AS table_name, 'customer_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(customer_id) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(customer_id)) = 'VARCHAR' THEN CAST(max(length(CAST(customer_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'first_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(first_name) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(first_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(first_name)) = 'VARCHAR' THEN CAST(max(length(CAST(first_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(50 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(first_name) > 50) AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'last_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(last_name) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(last_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(last_name)) = 'VARCHAR' THEN CAST(max(length(CAST(last_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(50 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(last_name) > 50) AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'email' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(email) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(email) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(email)) = 'VARCHAR' THEN CAST(max(length(CAST(email AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(100 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'gender' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(gender) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(gender) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(gender)) = 'VARCHAR' THEN CAST(max(length(CAST(gender AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(1 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(gender) > 1) AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'date_of_birth' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(date_of_birth) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(date_of_birth) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(date_of_birth)) = 'VARCHAR' THEN CAST(max(length(CAST(date_of_birth AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'state' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(state) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(state) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(state)) = 'VARCHAR' THEN CAST(max(length(CAST(state AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'created_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(created_date) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(created_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(created_date)) = 'VARCHAR' THEN CAST(max(length(CAST(created_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'is_active' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(is_active) AS t FROM shopper LIMIT 1)) AS data_type,
       CAST(count(*) - count(is_active) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(is_active)) = 'VARCHAR' THEN CAST(max(length(CAST(is_active AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM shopper
UNION ALL
SELECT 'sales_order' AS table_name, 'sales_order_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(sales_order_id) AS t FROM sales_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(sales_order_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(sales_order_id)) = 'VARCHAR' THEN CAST(max(length(CAST(sales_order_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order
UNION ALL
SELECT 'sales_order' AS table_name, 'customer_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(customer_id) AS t FROM sales_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(customer_id)) = 'VARCHAR' THEN CAST(max(length(CAST(customer_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order
UNION ALL
SELECT 'sales_order' AS table_name, 'store_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_id) AS t FROM sales_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_id)) = 'VARCHAR' THEN CAST(max(length(CAST(store_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order
UNION ALL
SELECT 'sales_order' AS table_name, 'order_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(order_date) AS t FROM sales_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(order_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(order_date)) = 'VARCHAR' THEN CAST(max(length(CAST(order_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order
UNION ALL
SELECT 'sales_order' AS table_name, 'order_status' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(order_status) AS t FROM sales_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(order_status) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(order_status)) = 'VARCHAR' THEN CAST(max(length(CAST(order_status AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order
UNION ALL
SELECT 'sales_order_line' AS table_name, 'sales_order_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(sales_order_line_id) AS t FROM sales_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(sales_order_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(sales_order_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(sales_order_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order_line
UNION ALL
SELECT 'sales_order_line' AS table_name, 'sales_order_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(sales_order_id) AS t FROM sales_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(sales_order_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(sales_order_id)) = 'VARCHAR' THEN CAST(max(length(CAST(sales_order_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order_line
UNION ALL
SELECT 'sales_order_line' AS table_name, 'product_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(product_id) AS t FROM sales_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(product_id)) = 'VARCHAR' THEN CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order_line
UNION ALL
SELECT 'sales_order_line' AS table_name, 'quantity' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(quantity) AS t FROM sales_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(quantity) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(quantity)) = 'VARCHAR' THEN CAST(max(length(CAST(quantity AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order_line
UNION ALL
SELECT 'sales_order_line' AS table_name, 'unit_price' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(unit_price) AS t FROM sales_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(unit_price) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(unit_price)) = 'VARCHAR' THEN CAST(max(length(CAST(unit_price AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order_line
UNION ALL
SELECT 'sales_order_line' AS table_name, 'discount_amount' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(discount_amount) AS t FROM sales_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(discount_amount) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(discount_amount)) = 'VARCHAR' THEN CAST(max(length(CAST(discount_amount AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM sales_order_line
UNION ALL
SELECT 'customer_return' AS table_name, 'return_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(return_id) AS t FROM customer_return LIMIT 1)) AS data_type,
       CAST(count(*) - count(return_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(return_id)) = 'VARCHAR' THEN CAST(max(length(CAST(return_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM customer_return
UNION ALL
SELECT 'customer_return' AS table_name, 'sales_order_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(sales_order_line_id) AS t FROM customer_return LIMIT 1)) AS data_type,
       CAST(count(*) - count(sales_order_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(sales_order_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(sales_order_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM customer_return
UNION ALL
SELECT 'customer_return' AS table_name, 'return_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(return_date) AS t FROM customer_return LIMIT 1)) AS data_type,
       CAST(count(*) - count(return_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(return_date)) = 'VARCHAR' THEN CAST(max(length(CAST(return_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM customer_return
UNION ALL
SELECT 'customer_return' AS table_name, 'return_quantity' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(return_quantity) AS t FROM customer_return LIMIT 1)) AS data_type,
       CAST(count(*) - count(return_quantity) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(return_quantity)) = 'VARCHAR' THEN CAST(max(length(CAST(return_quantity AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM customer_return
UNION ALL
SELECT 'customer_return' AS table_name, 'return_reason' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(return_reason) AS t FROM customer_return LIMIT 1)) AS data_type,
       CAST(count(*) - count(return_reason) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(return_reason)) = 'VARCHAR' THEN CAST(max(length(CAST(return_reason AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(200 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(return_reason) > 200) AS BIGINT) AS over_limit
FROM customer_return
UNION ALL
SELECT 'purchase_order' AS table_name, 'purchase_order_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(purchase_order_id) AS t FROM purchase_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(purchase_order_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(purchase_order_id)) = 'VARCHAR' THEN CAST(max(length(CAST(purchase_order_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'supplier_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(supplier_id) AS t FROM purchase_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(supplier_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(supplier_id)) = 'VARCHAR' THEN CAST(max(length(CAST(supplier_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'store_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_id) AS t FROM purchase_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_id)) = 'VARCHAR' THEN CAST(max(length(CAST(store_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'order_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(order_date) AS t FROM purchase_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(order_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(order_date)) = 'VARCHAR' THEN CAST(max(length(CAST(order_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'expected_delivery_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(expected_delivery_date) AS t FROM purchase_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(expected_delivery_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(expected_delivery_date)) = 'VARCHAR' THEN CAST(max(length(CAST(expected_delivery_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_status' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(po_status) AS t FROM purchase_order LIMIT 1)) AS data_type,
       CAST(count(*) - count(po_status) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(po_status)) = 'VARCHAR' THEN CAST(max(length(CAST(po_status AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order
UNION ALL
SELECT 'purchase_order_line' AS table_name, 'po_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(po_line_id) AS t FROM purchase_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(po_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(po_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(po_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order_line
UNION ALL
SELECT 'purchase_order_line' AS table_name, 'purchase_order_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(purchase_order_id) AS t FROM purchase_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(purchase_order_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(purchase_order_id)) = 'VARCHAR' THEN CAST(max(length(CAST(purchase_order_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order_line
UNION ALL
SELECT 'purchase_order_line' AS table_name, 'product_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(product_id) AS t FROM purchase_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(product_id)) = 'VARCHAR' THEN CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order_line
UNION ALL
SELECT 'purchase_order_line' AS table_name, 'quantity_ordered' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(quantity_ordered) AS t FROM purchase_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(quantity_ordered) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(quantity_ordered)) = 'VARCHAR' THEN CAST(max(length(CAST(quantity_ordered AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order_line
UNION ALL
SELECT 'purchase_order_line' AS table_name, 'unit_cost' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(unit_cost) AS t FROM purchase_order_line LIMIT 1)) AS data_type,
       CAST(count(*) - count(unit_cost) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(unit_cost)) = 'VARCHAR' THEN CAST(max(length(CAST(unit_cost AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM purchase_order_line
UNION ALL
SELECT 'goods_receipt' AS table_name, 'shipment_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(shipment_line_id) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(shipment_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(shipment_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(shipment_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'goods_receipt' AS table_name, 'shipment_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(shipment_id) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(shipment_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(shipment_id)) = 'VARCHAR' THEN CAST(max(length(CAST(shipment_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'goods_receipt' AS table_name, 'carrier_name' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(carrier_name) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(carrier_name) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(carrier_name)) = 'VARCHAR' THEN CAST(max(length(CAST(carrier_name AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(50 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(carrier_name) > 50) AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'goods_receipt' AS table_name, 'tracking_number' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(tracking_number) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(tracking_number) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(tracking_number)) = 'VARCHAR' THEN CAST(max(length(CAST(tracking_number AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(100 AS INTEGER) AS declared_max_length,
       CAST(count(*) FILTER (WHERE length(tracking_number) > 100) AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'goods_receipt' AS table_name, 'actual_arrival_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(actual_arrival_date) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(actual_arrival_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(actual_arrival_date)) = 'VARCHAR' THEN CAST(max(length(CAST(actual_arrival_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'goods_receipt' AS table_name, 'po_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(po_line_id) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(po_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(po_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(po_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'goods_receipt' AS table_name, 'quantity_received' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(quantity_received) AS t FROM goods_receipt LIMIT 1)) AS data_type,
       CAST(count(*) - count(quantity_received) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(quantity_received)) = 'VARCHAR' THEN CAST(max(length(CAST(quantity_received AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM goods_receipt
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'transaction_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(transaction_id) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(transaction_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(transaction_id)) = 'VARCHAR' THEN CAST(max(length(CAST(transaction_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'product_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(product_id) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(product_id)) = 'VARCHAR' THEN CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'store_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(store_id) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(store_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(store_id)) = 'VARCHAR' THEN CAST(max(length(CAST(store_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'transaction_date' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(transaction_date) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(transaction_date) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(transaction_date)) = 'VARCHAR' THEN CAST(max(length(CAST(transaction_date AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'transaction_type' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(transaction_type) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(transaction_type) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(transaction_type)) = 'VARCHAR' THEN CAST(max(length(CAST(transaction_type AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'quantity_change' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(quantity_change) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(quantity_change) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(quantity_change)) = 'VARCHAR' THEN CAST(max(length(CAST(quantity_change AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'reference_sales_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(reference_sales_line_id) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(reference_sales_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(reference_sales_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(reference_sales_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'reference_shipment_line_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(reference_shipment_line_id) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(reference_shipment_line_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(reference_shipment_line_id)) = 'VARCHAR' THEN CAST(max(length(CAST(reference_shipment_line_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
UNION ALL
SELECT 'inventory_transaction' AS table_name, 'reference_return_id' AS column_name,
       (SELECT CASE WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
          WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(t) END END
        FROM (SELECT typeof(reference_return_id) AS t FROM inventory_transaction LIMIT 1)) AS data_type,
       CAST(count(*) - count(reference_return_id) AS BIGINT) AS null_count,
       CASE WHEN typeof(any_value(reference_return_id)) = 'VARCHAR' THEN CAST(max(length(CAST(reference_return_id AS VARCHAR))) AS INTEGER) END AS max_length,
       CAST(NULL AS INTEGER) AS declared_max_length,
       CAST(NULL AS BIGINT) AS over_limit
FROM inventory_transaction
