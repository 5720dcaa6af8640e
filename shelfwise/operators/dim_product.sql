-- The product dimension.
SELECT product_id AS product_key, product_id AS source_product_id, sku, product_name, category_name, brand,
       unit_price, standard_cost, is_discontinued
FROM product
