-- Each category's sales and its percentage of all sales.
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0 THEN total_sales * 100.0 / sum(total_sales) OVER () END AS share_pct
FROM (
    SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.category
) per_category
