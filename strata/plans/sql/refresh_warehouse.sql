-- Rows per layer and table after a full refresh.
SELECT 'bronze' AS layer, table_name, row_count FROM load_bronze
UNION ALL SELECT 'silver', table_name, row_count FROM load_silver
UNION ALL SELECT 'gold', object_name, row_count FROM build_gold
