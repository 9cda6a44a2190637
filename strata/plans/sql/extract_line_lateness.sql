-- Per business day: files, late files, good lines, and lines dated before the file's day.
SELECT
    f.business_day,
    f.files,
    f.late_files,
    coalesce(l.lines, 0) AS lines,
    coalesce(l.dated_lines, 0) AS dated_lines,
    coalesce(l.backdated_lines, 0) AS backdated_lines,
    l.max_backdate_days
FROM (
    SELECT business_day, count(*) AS files, count(*) FILTER (WHERE days_late > 1) AS late_files
    FROM extract_file_audit GROUP BY business_day
) f
LEFT JOIN (
    SELECT business_day,
           count(*) AS lines,
           count(order_date) AS dated_lines,
           count(*) FILTER (WHERE business_day - order_date > 0) AS backdated_lines,
           CAST(max(CASE WHEN business_day - order_date > 0 THEN business_day - order_date END) AS INTEGER) AS max_backdate_days
    FROM (
        SELECT CAST(try_strptime(regexp_extract(file_name, '^sales_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS business_day,
               CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                    ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
        FROM ingest_sales_extracts
    ) dated
    GROUP BY business_day
) l ON l.business_day IS NOT DISTINCT FROM f.business_day
