-- One opening PO line per store and product at standard cost.
SELECT s.store_id, p.product_id, CAST(1 AS BIGINT) AS supplier_id, DATE '2022-12-15' AS order_date,
       DATE '2022-12-30' AS expected_delivery_date, 'Closed' AS po_status, 50 AS quantity_ordered,
       p.standard_cost AS unit_cost
FROM retail_store s, product p
