-- Customers whose first order falls in each month.
SELECT CAST(date_trunc('month', first_order) AS DATE) AS month, count(*) AS new_customers
FROM (
    SELECT customer_key, min(order_date) AS first_order
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
) firsts
GROUP BY 1
