-- One row per person (shoppers with one email) with all its orders.
WITH s AS (
  SELECT *, lower(trim(email, ' ')) AS mail, CASE WHEN coalesce(trim(email, ' '), '') = '' THEN customer_id END AS alone FROM shopper
),
m AS (SELECT customer_id AS old_id, min(customer_id) OVER (PARTITION BY mail, alone) AS new_id FROM s),
o AS (SELECT m.new_id, count(*) AS orders FROM sales_order so JOIN m ON m.old_id = so.customer_id GROUP BY 1)
SELECT min(s.customer_id) AS customer_id, mail AS email,
       arg_min(first_name, customer_id) FILTER (first_name IS NOT NULL) AS first_name,
       arg_min(last_name, customer_id) FILTER (last_name IS NOT NULL) AS last_name,
       arg_min(gender, customer_id) FILTER (gender IS NOT NULL) AS gender,
       arg_min(date_of_birth, customer_id) FILTER (date_of_birth IS NOT NULL) AS date_of_birth,
       arg_min(state, customer_id) FILTER (state IS NOT NULL) AS state,
       count(*) AS merged_records, coalesce(max(o.orders), 0) AS orders
FROM s LEFT JOIN o ON o.new_id = s.customer_id GROUP BY mail, alone
