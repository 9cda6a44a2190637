-- ERP rows whose customer number matches no cleansed customer.
SELECT 'demographics' AS source, d.cid FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
UNION ALL
SELECT 'location' AS source, l.cid FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
