-- Sales, quantity, customers, orders and lines per month of order date.
SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    count(DISTINCT customer_key) AS total_customers,
    count(DISTINCT order_number) AS orders,
    count(*) AS order_lines
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
