-- The store dimension.
SELECT store_id AS store_key, store_id AS source_store_id, store_name, store_type, city, state FROM retail_store
