-- Raw date values that cleansing cannot turn into dates, per column and value.
SELECT column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw_value FROM crm_sales_details
    UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
) cells
WHERE raw_value IS NOT NULL
  AND (raw_value = 0 OR length(CAST(raw_value AS VARCHAR)) <> 8
       OR try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') IS NULL)
GROUP BY column_name, raw_value
