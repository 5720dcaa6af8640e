-- Per cohort month and month offset over Completed orders.
WITH o AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM sales_order WHERE order_status = 'Completed' AND order_date IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
a AS (
  SELECT c.cohort_month,
         CAST((year(o.month) - year(c.cohort_month)) * 12 + month(o.month) - month(c.cohort_month) AS INTEGER)
           AS month_offset, o.customer_id
  FROM o JOIN c USING (customer_id)
),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT a.cohort_month, a.month_offset, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM a JOIN s USING (cohort_month) GROUP BY a.cohort_month, a.month_offset, s.cohort_size
