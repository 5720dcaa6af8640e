-- Weighted purchase price per supplier and product against current standard cost.
SELECT s.supplier_id, p.product_id, s.supplier_name, p.product_name, CAST(sum(l.quantity_ordered) AS BIGINT) AS units,
  CAST(sum(l.quantity_ordered * l.unit_cost) AS DOUBLE) / nullif(sum(l.quantity_ordered), 0) AS avg_unit_cost, p.standard_cost,
  CAST(sum(l.quantity_ordered * (l.unit_cost - p.standard_cost)) AS DECIMAL(38,2)) AS variance,
  CAST(sum(l.quantity_ordered * (l.unit_cost - p.standard_cost)) AS DOUBLE)
    / nullif(CAST(sum(l.quantity_ordered) * p.standard_cost AS DOUBLE), 0) AS variance_rate
FROM purchase_order_line l JOIN purchase_order o USING (purchase_order_id)
JOIN stock_supplier s USING (supplier_id) JOIN product p USING (product_id)
GROUP BY s.supplier_id, p.product_id, s.supplier_name, p.product_name, p.standard_cost
