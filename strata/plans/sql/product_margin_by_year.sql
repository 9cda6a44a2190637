-- Per product and order year: revenue, quantity, cost of goods at the current unit cost, and margin.
SELECT
    y.year, y.product_key, p.product_name, y.revenue, y.quantity,
    p.cost AS unit_cost,
    CAST(y.quantity * p.cost AS BIGINT) AS cost_of_goods,
    y.revenue - CAST(y.quantity * p.cost AS BIGINT) AS margin,
    CASE WHEN y.revenue <> 0 THEN (y.revenue - CAST(y.quantity * p.cost AS BIGINT)) * 100.0 / y.revenue END AS margin_pct
FROM (
    SELECT product_key, CAST(year(order_date) AS INTEGER) AS year,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY 1, 2
) y
LEFT JOIN dim_products p ON p.product_key = y.product_key
