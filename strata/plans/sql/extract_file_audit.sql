-- Per landed file: business day, first arrival, deliveries, line counts and days late.
SELECT
    d.file_name,
    CAST(try_strptime(regexp_extract(d.file_name, '^sales_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS business_day,
    d.first_received_at,
    d.deliveries,
    coalesce(c.lines, 0) AS lines,
    coalesce(c.good_lines, 0) AS good_lines,
    coalesce(c.bad_lines, 0) AS bad_lines,
    CAST(CAST(d.first_received_at AS DATE)
         - CAST(try_strptime(regexp_extract(d.file_name, '^sales_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS INTEGER) AS days_late
FROM (
    SELECT file_name, min(received_at) AS first_received_at, count(DISTINCT received_at) AS deliveries
    FROM sales_extract_lines GROUP BY file_name
) d
LEFT JOIN (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE status = 'good') AS good_lines,
           count(*) FILTER (WHERE status = 'bad') AS bad_lines
    FROM extract_parsed_lines GROUP BY file_name
) c ON c.file_name = d.file_name
