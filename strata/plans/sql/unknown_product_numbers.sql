-- Sales product numbers matching no current product, with their lines and sales.
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales
FROM silver_sales s
WHERE NOT EXISTS (
    SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
)
GROUP BY 1
