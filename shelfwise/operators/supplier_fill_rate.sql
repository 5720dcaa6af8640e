-- Per supplier name and PO month: PO lines, units ordered, units received and fill rate.
WITH g AS (SELECT po_line_id, sum(quantity_received) AS received FROM goods_receipt GROUP BY 1)
SELECT s.supplier_name, strftime(po.order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS po_lines,
       CAST(sum(pl.quantity_ordered) AS BIGINT) AS ordered, CAST(sum(coalesce(g.received, 0)) AS BIGINT) AS received,
       CAST(sum(coalesce(g.received, 0)) AS DOUBLE) / NULLIF(CAST(sum(pl.quantity_ordered) AS DOUBLE), 0) AS fill_rate
FROM purchase_order_line pl
JOIN purchase_order po ON po.purchase_order_id = pl.purchase_order_id
JOIN stock_supplier s ON s.supplier_id = po.supplier_id
LEFT JOIN g ON g.po_line_id = pl.po_line_id
GROUP BY 1, 2
