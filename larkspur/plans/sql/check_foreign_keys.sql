-- Child rows whose non-null reference names no parent; copies count once.
SELECT DISTINCT table_name, row_id, column_name, missing_id FROM (
    SELECT 'interactions' AS table_name, i.id AS row_id, 'contact_id' AS column_name, i.contact_id AS missing_id
    FROM interactions i WHERE i.contact_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = i.contact_id)
    UNION ALL
    SELECT 'leads', l.id, 'contact_id', l.contact_id
    FROM leads l WHERE l.contact_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = l.contact_id)
    UNION ALL
    SELECT 'customers', cu.id, 'contact_id', cu.contact_id
    FROM customers cu WHERE cu.contact_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = cu.contact_id)
    UNION ALL
    SELECT 'customer_orders', o.id, 'customer_id', o.customer_id
    FROM customer_orders o WHERE o.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customers cu WHERE cu.id = o.customer_id)
)
