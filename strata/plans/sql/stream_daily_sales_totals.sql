-- Per order date of the streamed cleansed lines: lines, distinct orders, quantity and sales.
SELECT sls_order_dt AS order_date, count(*) AS lines, count(DISTINCT sls_ord_num) AS orders,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales
FROM stream_sales_extracts_to_silver
GROUP BY sls_order_dt
