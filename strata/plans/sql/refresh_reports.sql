-- Rows and total sales of every stored report.
SELECT 'sales_by_month' AS report_name, count(*) AS row_count, sum(total_sales)::BIGINT AS total_sales FROM sales_by_month
UNION ALL SELECT 'sales_by_year', count(*), sum(total_sales)::BIGINT FROM sales_by_year
UNION ALL SELECT 'running_sales_by_month', count(*), sum(total_sales)::BIGINT FROM running_sales_by_month
UNION ALL SELECT 'sales_by_country_year', count(*), sum(total_sales)::BIGINT FROM sales_by_country_year
UNION ALL SELECT 'sales_by_age_band_gender', count(*), sum(total_sales)::BIGINT FROM sales_by_age_band_gender
UNION ALL SELECT 'category_share_of_sales', count(*), sum(total_sales)::BIGINT FROM category_share_of_sales
UNION ALL SELECT 'product_report', count(*), sum(total_sales)::BIGINT FROM product_report
UNION ALL SELECT 'product_yearly_performance', count(*), NULL FROM product_yearly_performance
UNION ALL SELECT 'top_products_by_category', count(*), sum(total_sales)::BIGINT FROM top_products_by_category
UNION ALL SELECT 'customer_report', count(*), sum(total_sales)::BIGINT FROM customer_report
UNION ALL SELECT 'top_customers_by_revenue', count(*), sum(total_sales)::BIGINT FROM top_customers_by_revenue
UNION ALL SELECT 'customers_by_country', count(*), NULL FROM customers_by_country
UNION ALL SELECT 'new_customers_by_month', count(*), NULL FROM new_customers_by_month
UNION ALL SELECT 'cohort_retention', count(*), NULL FROM cohort_retention
UNION ALL SELECT 'repeat_purchase_rate', count(*), NULL FROM repeat_purchase_rate
UNION ALL SELECT 'rfm_scores', count(*), NULL FROM rfm_scores
