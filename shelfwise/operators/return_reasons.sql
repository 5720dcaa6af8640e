-- Per cleaned return reason: returns, units and share of all returned units.
WITH r AS (
  SELECT CASE WHEN lower(trim(return_reason)) IS NULL OR lower(trim(return_reason)) = '' THEN 'unspecified'
              ELSE lower(trim(return_reason)) END AS reason, return_quantity
  FROM customer_return
)
SELECT reason, CAST(count(*) AS BIGINT) AS returns, CAST(sum(return_quantity) AS BIGINT) AS units,
       CAST(sum(return_quantity) AS DOUBLE) / NULLIF(CAST((SELECT sum(return_quantity) FROM customer_return) AS DOUBLE), 0)
         AS unit_share
FROM r GROUP BY reason
