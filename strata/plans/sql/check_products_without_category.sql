-- Current products whose category code matches no category.
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.cat_id AS category_id
FROM silver_products p
WHERE p.prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
