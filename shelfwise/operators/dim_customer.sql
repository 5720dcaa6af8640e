-- The customer dimension with a full name.
SELECT customer_id AS customer_key, customer_id AS source_customer_id, first_name || ' ' || last_name AS full_name,
       email, gender, state
FROM shopper
