-- Monthly sales, quantity and orders per product category and subcategory.
SELECT
    CAST(date_trunc('month', f.order_date) AS DATE) AS month,
    p.category,
    p.subcategory,
    CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
    count(DISTINCT f.order_number) AS orders
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3
