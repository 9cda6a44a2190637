-- Per sold product: orders, customers, revenue, quantity, sales span, recency and average prices.
SELECT
    a.product_key, p.product_name, p.category, p.subcategory, p.cost,
    a.orders, a.customers, a.total_sales, a.total_quantity, a.first_sale_date, a.last_sale_date,
    CAST((year(a.last_sale_date) - year(a.first_sale_date)) * 12 + month(a.last_sale_date) - month(a.first_sale_date) AS INTEGER) AS lifespan_months,
    CAST((year(DATE '{as_of_date}') - year(a.last_sale_date)) * 12 + month(DATE '{as_of_date}') - month(a.last_sale_date) AS INTEGER) AS recency_months,
    a.avg_selling_price,
    a.total_sales / a.orders AS avg_order_revenue
FROM (
    SELECT product_key,
           count(DISTINCT order_number) AS orders,
           count(DISTINCT customer_key) AS customers,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
           min(order_date) AS first_sale_date,
           max(order_date) AS last_sale_date,
           avg(CASE WHEN sales_amount IS NOT NULL AND quantity > 0 THEN sales_amount / quantity END) AS avg_selling_price
    FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_key
) a
LEFT JOIN dim_products p ON p.product_key = a.product_key
