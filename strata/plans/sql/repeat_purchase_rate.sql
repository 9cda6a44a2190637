-- Per order year, the share of buying customers with two or more orders that year.
SELECT year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM (
    SELECT CAST(year(order_date) AS INTEGER) AS year, customer_key, count(DISTINCT order_number) AS orders
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
) per_customer
GROUP BY year
