-- Rows returned by each of the nineteen quality checks.
SELECT 'check_customer_pk' AS check_name, count(*) AS rows_returned FROM check_customer_pk
UNION ALL SELECT 'check_customer_spaces', count(*) FROM check_customer_spaces
UNION ALL SELECT 'profile_marital_status', count(*) FROM profile_marital_status
UNION ALL SELECT 'check_product_pk', count(*) FROM check_product_pk
UNION ALL SELECT 'check_product_spaces', count(*) FROM check_product_spaces
UNION ALL SELECT 'check_product_cost', count(*) FROM check_product_cost
UNION ALL SELECT 'profile_product_line', count(*) FROM profile_product_line
UNION ALL SELECT 'check_product_date_order', count(*) FROM check_product_date_order
UNION ALL SELECT 'check_raw_due_dates', count(*) FROM check_raw_due_dates
UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
UNION ALL SELECT 'check_sales_consistency', count(*) FROM check_sales_consistency
UNION ALL SELECT 'check_birthdate_range', count(*) FROM check_birthdate_range
UNION ALL SELECT 'profile_gender', count(*) FROM profile_gender
UNION ALL SELECT 'profile_country', count(*) FROM profile_country
UNION ALL SELECT 'check_category_spaces', count(*) FROM check_category_spaces
UNION ALL SELECT 'profile_maintenance', count(*) FROM profile_maintenance
UNION ALL SELECT 'check_customer_key_unique', count(*) FROM check_customer_key_unique
UNION ALL SELECT 'check_product_key_unique', count(*) FROM check_product_key_unique
UNION ALL SELECT 'check_fact_orphans', count(*) FROM check_fact_orphans
