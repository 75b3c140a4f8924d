-- Ids that occur on two or more rows of a stored table.
SELECT 'contacts' AS table_name, id AS row_id, COUNT(*) AS copies FROM contacts GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'interactions', id, COUNT(*) FROM interactions GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'leads', id, COUNT(*) FROM leads GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', id, COUNT(*) FROM customers GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'customer_orders', id, COUNT(*) FROM customer_orders GROUP BY id HAVING COUNT(*) > 1
