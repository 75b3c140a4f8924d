-- Row counts of the three tables laid out by their foreign key (all rows kept).
SELECT 'customer_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customer_orders
UNION ALL SELECT 'interactions', CAST(COUNT(*) AS BIGINT) FROM interactions
UNION ALL SELECT 'leads', CAST(COUNT(*) AS BIGINT) FROM leads
