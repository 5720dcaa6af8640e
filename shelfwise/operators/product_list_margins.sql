-- Per categorised product: category, parent category, list price, cost and list margin.
SELECT product_id, product_name, category_name, parent_category_name, unit_price, standard_cost,
       CAST(unit_price - standard_cost AS DOUBLE) / NULLIF(CAST(unit_price AS DOUBLE), 0) AS margin
FROM product WHERE category_id IS NOT NULL
