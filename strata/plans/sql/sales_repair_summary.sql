-- Lines whose amount or price cleansing changed, and lines still inconsistent afterwards.
SELECT
    count(*) AS lines,
    count(*) FILTER (WHERE raw_sales IS DISTINCT FROM new_sales) AS sales_changed,
    count(*) FILTER (WHERE raw_price IS DISTINCT FROM new_price) AS price_changed,
    count(*) FILTER (WHERE raw_sales IS DISTINCT FROM new_sales AND raw_price IS DISTINCT FROM new_price) AS both_changed,
    count(*) FILTER (WHERE new_sales IS NULL OR qty IS NULL OR new_price IS NULL
                        OR new_sales <= 0 OR qty <= 0 OR new_price <= 0
                        OR new_sales <> qty * new_price) AS still_flagged
FROM (
    SELECT
        sls_sales AS raw_sales,
        sls_price AS raw_price,
        sls_quantity AS qty,
        CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
             THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS new_sales,
        CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
             ELSE sls_price END AS new_price
    FROM crm_sales_details
) paired
