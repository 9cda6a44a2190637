-- Cleansed customers by whether ERP demographics and locations match them.
SELECT has_demographics, has_location, count(*) AS customers
FROM (
    SELECT
        EXISTS (SELECT 1 FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_demographics,
        EXISTS (SELECT 1 FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_location
    FROM silver_customers c
) flags
GROUP BY has_demographics, has_location
