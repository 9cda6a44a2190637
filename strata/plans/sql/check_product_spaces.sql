-- Cleansed product names with a leading space (trailing spaces ignored).
SELECT prd_nm FROM silver_products WHERE starts_with(rtrim(prd_nm, ' '), ' ')
