-- Product numbers, as sales look them up, with more than one current dimension row.
SELECT upper(rtrim(product_number, ' ')) AS product_number, count(*) AS row_count
FROM dim_products GROUP BY 1 HAVING count(*) > 1
