-- Sales, customers and orders per customer country and order year.
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
