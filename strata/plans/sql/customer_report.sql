-- Per buying customer: orders, spending, products, order span, recency, age and averages.
SELECT
    a.customer_key,
    c.customer_number,
    c.first_name || ' ' || c.last_name AS customer_name,
    CAST(year(DATE '{as_of_date}') - year(c.birthdate)
         - CASE WHEN month(DATE '{as_of_date}') < month(c.birthdate)
                  OR (month(DATE '{as_of_date}') = month(c.birthdate) AND day(DATE '{as_of_date}') < day(c.birthdate))
                THEN 1 ELSE 0 END AS INTEGER) AS age,
    a.orders, a.total_sales, a.total_quantity, a.products, a.first_order_date, a.last_order_date,
    CAST((year(a.last_order_date) - year(a.first_order_date)) * 12 + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan_months,
    CAST((year(DATE '{as_of_date}') - year(a.last_order_date)) * 12 + month(DATE '{as_of_date}') - month(a.last_order_date) AS INTEGER) AS recency_months,
    a.total_sales / a.orders AS avg_order_value,
    CASE WHEN (year(a.last_order_date) - year(a.first_order_date)) * 12 + month(a.last_order_date) - month(a.first_order_date) = 0
         THEN CAST(a.total_sales AS DOUBLE)
         ELSE a.total_sales / ((year(a.last_order_date) - year(a.first_order_date)) * 12 + month(a.last_order_date) - month(a.first_order_date))
    END AS avg_monthly_spend
FROM (
    SELECT customer_key,
           count(DISTINCT order_number) AS orders,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
           count(DISTINCT product_key) AS products,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
) a
LEFT JOIN dim_customers c ON c.customer_key = a.customer_key
