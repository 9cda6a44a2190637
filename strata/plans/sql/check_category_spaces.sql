-- Category rows whose name, subcategory or maintenance flag has a leading space.
SELECT * FROM silver_categories
WHERE starts_with(rtrim(cat, ' '), ' ') OR starts_with(rtrim(subcat, ' '), ' ') OR starts_with(rtrim(maintenance, ' '), ' ')
