-- Per product number and order year: revenue and cost of goods at the version cost valid on each order date.
SELECT
    d.product_number,
    CAST(year(d.order_date) AS INTEGER) AS year,
    CAST(sum(d.revenue) AS BIGINT) AS revenue,
    CAST(sum(d.quantity) AS BIGINT) AS quantity,
    CAST(coalesce(sum(CASE WHEN c.unit_cost IS NULL THEN d.quantity END), 0) AS BIGINT) AS uncosted_quantity,
    CAST(coalesce(sum(CASE WHEN c.unit_cost IS NULL THEN d.revenue END), 0) AS BIGINT) AS uncosted_revenue,
    CAST(coalesce(sum(d.quantity * c.unit_cost), 0) AS BIGINT) AS cost_of_goods,
    CAST(coalesce(sum(CASE WHEN c.unit_cost IS NOT NULL THEN d.revenue END), 0) AS BIGINT) - CAST(coalesce(sum(d.quantity * c.unit_cost), 0) AS BIGINT) AS margin
FROM (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt AS order_date,
           coalesce(sum(sls_sales), 0) AS revenue, coalesce(sum(sls_quantity), 0) AS quantity
    FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2
) d
LEFT JOIN (
    SELECT product_number, order_date, prd_cost AS unit_cost
    FROM (
        SELECT s.product_number, s.order_date, v.prd_cost,
               row_number() OVER (PARTITION BY s.product_number, s.order_date ORDER BY v.prd_start_dt DESC, v.prd_id) AS rn
        FROM (SELECT DISTINCT upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt AS order_date
              FROM silver_sales WHERE sls_order_dt IS NOT NULL) s
        JOIN silver_products v ON upper(rtrim(v.prd_key, ' ')) = s.product_number
         AND s.order_date >= v.prd_start_dt AND (v.prd_end_dt IS NULL OR s.order_date <= v.prd_end_dt)
    ) ranked
    WHERE rn = 1
) c ON c.product_number = d.product_number AND c.order_date = d.order_date
GROUP BY 1, 2
