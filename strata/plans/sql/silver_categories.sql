-- Cleansed ERP categories: the list unchanged with the load stamp.
SELECT id, cat, subcat, maintenance, TIMESTAMP '{as_of}' AS dwh_create_date
FROM erp_px_cat_g1v2
