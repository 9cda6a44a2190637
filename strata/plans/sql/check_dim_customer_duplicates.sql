-- Customers with more than one dimension row.
SELECT customer_id, count(*) AS row_count FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
