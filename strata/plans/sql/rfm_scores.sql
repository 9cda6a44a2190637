-- Recency, frequency and monetary scores 1..5 from the number of customers strictly worse.
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM (
    SELECT customer_key,
           CAST(DATE '{as_of_date}' - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT order_number) AS frequency,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
) measures
