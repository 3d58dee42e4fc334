SELECT 'bronze' AS layer, true AS namespace_exists, true AS table_exists, count(*) AS row_count FROM bronze_bars
UNION ALL
SELECT unnest(['silver', 'gold']), true, false, NULL
