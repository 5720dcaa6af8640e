-- Per product in the ledger: units sold, units returned and their ratio at four decimals.
WITH g AS (
  SELECT t.product_id,
         CAST(sum(CASE WHEN t.transaction_type = 'Sale' THEN abs(t.quantity_change) END) AS BIGINT) AS sold,
         CAST(sum(CASE WHEN t.transaction_type = 'Return' THEN t.quantity_change END) AS BIGINT) AS returned
  FROM (SELECT DISTINCT * FROM inventory_transaction) t GROUP BY 1
)
SELECT g.product_id, p.product_name, g.sold, g.returned,
       CAST(round(CAST(g.returned AS DECIMAL(38,10)) / NULLIF(g.sold, 0), 4) AS DECIMAL(18,4)) AS return_rate
FROM g JOIN product p ON p.product_id = g.product_id
