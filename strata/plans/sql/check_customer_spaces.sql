-- Cleansed customer numbers with a leading space (trailing spaces ignored).
SELECT cst_key FROM silver_customers WHERE starts_with(rtrim(cst_key, ' '), ' ')
