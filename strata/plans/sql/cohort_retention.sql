-- Active customers per first-order cohort and months since the cohort month.
SELECT cohort_month, months_since, count(*) AS active_customers, cohort_size,
       count(*) / cohort_size AS retention
FROM (
    SELECT a.customer_key, c.cohort_month, c.cohort_size,
           CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since
    FROM (
        SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
        FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    ) a
    JOIN (
        SELECT customer_key, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (
            SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
            FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
        ) firsts
    ) c ON c.customer_key = a.customer_key
) cells
GROUP BY cohort_month, months_since, cohort_size
