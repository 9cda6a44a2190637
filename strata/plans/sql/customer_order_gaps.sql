-- Per customer id: distinct order dates, mean and longest gap between consecutive dates.
SELECT sls_cust_id, count(*) AS order_dates,
       (max(sls_order_dt) - min(sls_order_dt)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
    SELECT sls_cust_id, sls_order_dt,
           sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
    FROM (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales WHERE sls_order_dt IS NOT NULL) d
) gaps
GROUP BY sls_cust_id
HAVING count(*) >= 2
