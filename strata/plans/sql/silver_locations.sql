-- Cleansed ERP locations: separators removed from numbers, country codes standardised.
SELECT
    replace(cid, '-', '') AS cid,
    CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
         WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
         WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
         ELSE trim(cntry, ' ') END AS cntry,
    TIMESTAMP '{as_of}' AS dwh_create_date
FROM erp_loc_a101
