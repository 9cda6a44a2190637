-- Orders and their sales by number of lines per order.
SELECT lines_per_order, count(*) AS orders, CAST(sum(order_sales) AS BIGINT) AS total_sales
FROM (
    SELECT sls_ord_num, count(*) AS lines_per_order, coalesce(sum(sls_sales), 0) AS order_sales
    FROM silver_sales GROUP BY sls_ord_num
) orders
GROUP BY lines_per_order
