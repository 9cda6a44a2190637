-- The five best-selling products of each category by revenue, ties included.
SELECT category, product_key, product_name, total_sales, sales_rank
FROM (
    SELECT p.category, s.product_key, p.product_name, s.total_sales,
           CAST(rank() OVER (PARTITION BY p.category ORDER BY s.total_sales DESC) AS INTEGER) AS sales_rank
    FROM (
        SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
    ) s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
) ranked
WHERE sales_rank <= 5
