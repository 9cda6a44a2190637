-- Monthly sales with a running total and a running average of the monthly average price.
SELECT
    month,
    total_sales,
    avg_price,
    CAST(sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales,
    avg(avg_price) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg_price
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
           avg(price) AS avg_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
) monthly
