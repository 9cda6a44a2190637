-- Distinct cleansed countries, sorted.
SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry NULLS FIRST
