-- Sales and customers by ten-year age band and gender.
SELECT age_band, gender, count(DISTINCT customer_key) AS customers, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
FROM (
    SELECT f.customer_key, f.sales_amount, c.gender,
           CAST(floor((year(DATE '{as_of_date}') - year(c.birthdate)
                 - CASE WHEN month(DATE '{as_of_date}') < month(c.birthdate)
                          OR (month(DATE '{as_of_date}') = month(c.birthdate) AND day(DATE '{as_of_date}') < day(c.birthdate))
                        THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS age_band
    FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
) t
GROUP BY age_band, gender
