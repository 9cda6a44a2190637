-- Distinct maintenance flags.
SELECT DISTINCT maintenance FROM silver_categories
