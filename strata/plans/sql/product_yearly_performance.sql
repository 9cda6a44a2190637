-- Each product's yearly sales against its own average year and the previous calendar year.
SELECT
    y.year, y.product_key, p.product_name, y.sales,
    avg(y.sales) OVER (PARTITION BY y.product_key) AS avg_sales,
    y.sales - avg(y.sales) OVER (PARTITION BY y.product_key) AS diff_avg,
    prev.sales AS prev_year_sales,
    y.sales - prev.sales AS diff_prev
FROM (
    SELECT product_key, CAST(year(order_date) AS INTEGER) AS year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2
) y
LEFT JOIN (
    SELECT product_key, CAST(year(order_date) AS INTEGER) AS year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2
) prev ON prev.product_key = y.product_key AND prev.year = y.year - 1
LEFT JOIN dim_products p ON p.product_key = y.product_key
