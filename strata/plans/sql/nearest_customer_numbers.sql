-- Customers without ERP row whose number is the same as, or one character away from, an ERP number without customer.
SELECT source, cid, customer_id, customer_number, differences FROM (
    SELECT u.source, u.cid, c.cst_id AS customer_id, c.cst_key AS customer_number,
        levenshtein(upper(replace(u.cid, ' ', '')), upper(replace(c.cst_key, ' ', '')))::INT AS differences
    FROM (SELECT DISTINCT source, cid FROM unmatched_erp_customers) u, silver_customers c
    WHERE NOT EXISTS (
        SELECT 1 FROM (
            SELECT 'demographics' AS source, cid FROM silver_demographics
            UNION ALL SELECT 'location', cid FROM silver_locations
        ) e WHERE e.source = u.source AND upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    )
) pairs
WHERE differences <= 1
QUALIFY differences = min(differences) OVER (PARTITION BY source, cid)
