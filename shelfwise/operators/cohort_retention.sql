-- Per cohort: size and share active exactly 0, 1, 2, 3, 6 and 12 months later.
WITH o AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM sales_order WHERE order_status = 'Completed' AND order_date IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
a AS (
  SELECT c.cohort_month,
         (year(o.month) - year(c.cohort_month)) * 12 + month(o.month) - month(c.cohort_month) AS k, o.customer_id
  FROM o JOIN c USING (customer_id)
),
s AS (SELECT cohort_month, count(*) AS n FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, k, count(DISTINCT customer_id) AS active FROM a GROUP BY 1, 2)
SELECT strftime(s.cohort_month, '%Y-%m') AS cohort, CAST(s.n AS BIGINT) AS cohort_size,
       max(CASE WHEN k = 0 THEN active / n END) AS m0,
       max(CASE WHEN k = 1 THEN active / n END) AS m1,
       max(CASE WHEN k = 2 THEN active / n END) AS m2,
       max(CASE WHEN k = 3 THEN active / n END) AS m3,
       max(CASE WHEN k = 6 THEN active / n END) AS m6,
       max(CASE WHEN k = 12 THEN active / n END) AS m12
FROM s JOIN g USING (cohort_month) GROUP BY s.cohort_month, s.n
