-- Distinct cleansed birthdates before 1924 or after the run time.
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > TIMESTAMP '{as_of}'
