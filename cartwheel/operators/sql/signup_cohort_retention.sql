-- Ordering shoppers per sign-up month cohort and order month.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', timezone('UTC', ANY_VALUE({instant:first_join_date})))::DATE
               AS cohort_month
    FROM shoppers GROUP BY customer_id
),
cohort_of AS (SELECT * FROM cohorts WHERE cohort_month IS NOT NULL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort_of GROUP BY cohort_month),
ordering AS (
    SELECT DISTINCT customer_id,
           date_trunc('month', timezone('UTC', {instant:created_at}))::DATE AS order_month
    FROM (SELECT DISTINCT * FROM transactions)
)
SELECT c.cohort_month, o.order_month,
       CAST((year(o.order_month) - year(c.cohort_month)) * 12
            + month(o.order_month) - month(c.cohort_month) AS INTEGER) AS months_since,
       ANY_VALUE(s.cohort_size) AS cohort_size, COUNT(*) AS active
FROM ordering o JOIN cohort_of c USING (customer_id) JOIN sizes s USING (cohort_month)
WHERE o.order_month IS NOT NULL
GROUP BY c.cohort_month, o.order_month
