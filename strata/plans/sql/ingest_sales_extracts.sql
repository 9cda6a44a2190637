-- Raw sales rows from the good lines of each file's earliest delivery.
SELECT
    file_name, line_no,
    nullif(fields[1], '') AS sls_ord_num,
    nullif(fields[2], '') AS sls_prd_key,
    CAST(nullif(fields[3], '') AS BIGINT) AS sls_cust_id,
    CAST(nullif(fields[4], '') AS INTEGER) AS sls_order_dt,
    CAST(nullif(fields[5], '') AS INTEGER) AS sls_ship_dt,
    CAST(nullif(fields[6], '') AS INTEGER) AS sls_due_dt,
    CAST(nullif(fields[7], '') AS INTEGER) AS sls_sales,
    CAST(nullif(fields[8], '') AS INTEGER) AS sls_quantity,
    CAST(nullif(fields[9], '') AS INTEGER) AS sls_price
FROM extract_parsed_lines
WHERE status = 'good'
