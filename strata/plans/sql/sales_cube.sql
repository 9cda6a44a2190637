-- Sales by order year, customer country and product category, with all subtotals.
SELECT CAST(year AS INTEGER) AS year, country, category,
       grouping(year) = 1 AS all_years, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM (
  SELECT f.*, year(f.order_date) AS year, c.country, p.category
  FROM fact_sales f
  LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  LEFT JOIN dim_products p ON p.product_key = f.product_key
) lines
GROUP BY CUBE (year, country, category)
