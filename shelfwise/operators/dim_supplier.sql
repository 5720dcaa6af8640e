-- The supplier dimension.
SELECT supplier_id AS supplier_key, supplier_id AS source_supplier_id, supplier_name, contact_person FROM stock_supplier
