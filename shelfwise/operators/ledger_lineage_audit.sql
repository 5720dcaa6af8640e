-- Documents without exactly one ledger movement of the expected quantity.
WITH ledger AS (SELECT DISTINCT * FROM inventory_transaction),
checked AS (
  SELECT 'sale' AS document, l.sales_order_line_id AS document_id, -any_value(l.quantity) AS expected_change,
         count(t.transaction_id) AS movements, coalesce(sum(t.quantity_change), 0) AS posted_change
  FROM (SELECT DISTINCT * FROM sales_order_line) l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
  LEFT JOIN ledger t ON t.reference_sales_line_id = l.sales_order_line_id
  WHERE o.order_status IS DISTINCT FROM 'Cancelled' GROUP BY 2
  UNION ALL
  SELECT 'receipt', g.shipment_line_id, any_value(g.quantity_received), count(t.transaction_id), coalesce(sum(t.quantity_change), 0)
  FROM goods_receipt g LEFT JOIN ledger t ON t.reference_shipment_line_id = g.shipment_line_id GROUP BY 2
  UNION ALL
  SELECT 'return', r.return_id, any_value(r.return_quantity), count(t.transaction_id), coalesce(sum(t.quantity_change), 0)
  FROM customer_return r LEFT JOIN ledger t ON t.reference_return_id = r.return_id GROUP BY 2
)
SELECT *, CASE WHEN movements = 0 THEN 'missing' WHEN movements > 1 THEN 'repeated' ELSE 'wrong quantity' END AS issue
FROM checked WHERE movements <> 1 OR posted_change IS DISTINCT FROM expected_change
