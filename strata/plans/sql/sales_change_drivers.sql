-- Each category's change in yearly sales, split into volume, prices, new products and lost ones.
SELECT y.year, p.category,
       CAST(coalesce(sum(n.s), 0) AS BIGINT) AS sales,
       CAST(coalesce(sum(o.s), 0) AS BIGINT) AS prev_sales,
       CAST(coalesce(sum(n.s) FILTER (o.s IS NULL), 0) AS BIGINT) AS new_products,
       CAST(-coalesce(sum(o.s) FILTER (n.s IS NULL), 0) AS BIGINT) AS lost_products,
       coalesce(sum(CASE WHEN o.q > 0 THEN (n.q - o.q) * o.s / o.q ELSE 0 END) FILTER (n.s IS NOT NULL AND o.s IS NOT NULL), 0)::DOUBLE AS volume_effect,
       coalesce(sum(CASE WHEN o.q > 0 THEN n.s - n.q * o.s / o.q ELSE n.s - o.s END) FILTER (n.s IS NOT NULL AND o.s IS NOT NULL), 0)::DOUBLE AS price_effect
FROM (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM fact_sales WHERE product_key IS NOT NULL) y
JOIN (SELECT DISTINCT year(order_date) + 1 AS year FROM fact_sales WHERE product_key IS NOT NULL) before ON before.year = y.year
CROSS JOIN dim_products p
LEFT JOIN (SELECT product_key, year(order_date) AS year, coalesce(sum(sales_amount), 0) AS s, coalesce(sum(quantity), 0) AS q
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2) n ON n.product_key = p.product_key AND n.year = y.year
LEFT JOIN (SELECT product_key, year(order_date) AS year, coalesce(sum(sales_amount), 0) AS s, coalesce(sum(quantity), 0) AS q
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2) o ON o.product_key = p.product_key AND o.year = y.year - 1
WHERE n.s IS NOT NULL OR o.s IS NOT NULL
GROUP BY 1, 2
