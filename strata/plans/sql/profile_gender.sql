-- Distinct cleansed ERP genders.
SELECT DISTINCT gen FROM silver_demographics
