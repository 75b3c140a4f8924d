-- Required columns that are null; copies of a row count once.
SELECT DISTINCT table_name, row_id, column_name FROM (
    SELECT 'contacts' AS table_name, id AS row_id, 'name' AS column_name FROM contacts WHERE name IS NULL
    UNION ALL SELECT 'contacts', id, 'email' FROM contacts WHERE email IS NULL
    UNION ALL SELECT 'interactions', id, 'contact_id' FROM interactions WHERE contact_id IS NULL
    UNION ALL SELECT 'leads', id, 'contact_id' FROM leads WHERE contact_id IS NULL
    UNION ALL SELECT 'leads', id, 'lead_score' FROM leads WHERE lead_score IS NULL
    UNION ALL SELECT 'leads', id, 'stage' FROM leads WHERE stage IS NULL
    UNION ALL SELECT 'customers', id, 'contact_id' FROM customers WHERE contact_id IS NULL
    UNION ALL SELECT 'customers', id, 'status' FROM customers WHERE status IS NULL
    UNION ALL SELECT 'customer_orders', id, 'customer_id' FROM customer_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'customer_orders', id, 'amount' FROM customer_orders WHERE amount IS NULL
    UNION ALL SELECT 'customer_orders', id, 'status' FROM customer_orders WHERE status IS NULL
)
