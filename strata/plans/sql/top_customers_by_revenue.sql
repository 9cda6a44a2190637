-- The ten customers with the highest revenue, ties included.
SELECT r.customer_key, c.customer_number, c.first_name, c.last_name, c.country, r.total_sales, r.sales_rank
FROM (
    SELECT customer_key, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
    FROM (
        SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
    ) s
) r
LEFT JOIN dim_customers c ON c.customer_key = r.customer_key
WHERE r.sales_rank <= 10
