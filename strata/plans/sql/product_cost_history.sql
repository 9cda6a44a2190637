-- Each product version's cost beside the previous version's cost.
SELECT prd_id, substr(prd_key, 7) AS product_number, CAST(prd_start_dt AS DATE) AS start_date,
       coalesce(prd_cost, 0) AS cost,
       CAST(version AS INTEGER) AS version,
       CAST(prev_cost AS INTEGER) AS prev_cost,
       CAST(coalesce(prd_cost, 0) - prev_cost AS INTEGER) AS cost_change
FROM (
    SELECT *,
           row_number() OVER w AS version,
           CASE WHEN row_number() OVER w > 1 THEN coalesce(lag(prd_cost) OVER w, 0) END AS prev_cost
    FROM crm_prd_info
    WINDOW w AS (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                 prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
    )
) versions
