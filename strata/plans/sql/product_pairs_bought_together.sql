-- Pairs of products bought in the same order, in at least two orders.
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
FROM (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales) a
JOIN (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales) b
  ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY 1, 2
HAVING count(*) >= 2
