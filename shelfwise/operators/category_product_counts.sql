-- Products per category name, NULL as its own group.
SELECT category_name, CAST(count(*) AS BIGINT) AS products FROM product GROUP BY category_name
