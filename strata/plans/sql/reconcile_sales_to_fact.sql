-- Cleansed sales against the fact: counts, multiplied rows, missing keys and totals.
SELECT
    s.silver_rows, f.fact_rows, f.fact_rows - s.silver_rows AS extra_rows,
    f.missing_product, f.missing_customer, s.silver_sales_total, f.fact_sales_total
FROM (SELECT count(*) AS silver_rows, CAST(sum(sls_sales) AS BIGINT) AS silver_sales_total FROM silver_sales) s,
     (SELECT count(*) AS fact_rows,
             count(*) FILTER (WHERE product_key IS NULL) AS missing_product,
             count(*) FILTER (WHERE customer_key IS NULL) AS missing_customer,
             CAST(sum(sales_amount) AS BIGINT) AS fact_sales_total
      FROM fact_sales) f
