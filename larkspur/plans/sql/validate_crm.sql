-- Every integrity rule over the five stored tables, in one shape.
SELECT DISTINCT table_name, 'not_null' AS rule, row_id, column_name, CAST(NULL AS VARCHAR) AS value FROM (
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
UNION ALL
SELECT table_name, 'primary_key', row_id, 'id', CAST(row_id AS VARCHAR) FROM (
    SELECT 'contacts' AS table_name, id AS row_id FROM contacts GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'interactions', id FROM interactions GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'leads', id FROM leads GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'customers', id FROM customers GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'customer_orders', id FROM customer_orders GROUP BY id HAVING COUNT(*) > 1
)
UNION ALL
SELECT DISTINCT table_name, 'foreign_key', row_id, column_name, CAST(missing_id AS VARCHAR) FROM (
    SELECT 'interactions' AS table_name, i.id AS row_id, 'contact_id' AS column_name, i.contact_id AS missing_id
    FROM interactions i WHERE i.contact_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = i.contact_id)
    UNION ALL SELECT 'leads', l.id, 'contact_id', l.contact_id
    FROM leads l WHERE l.contact_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = l.contact_id)
    UNION ALL SELECT 'customers', cu.id, 'contact_id', cu.contact_id
    FROM customers cu WHERE cu.contact_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.id = cu.contact_id)
    UNION ALL SELECT 'customer_orders', o.id, 'customer_id', o.customer_id
    FROM customer_orders o WHERE o.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customers cu WHERE cu.id = o.customer_id)
)
UNION ALL
SELECT 'customers', 'one_to_one', id, 'contact_id', CAST(contact_id AS VARCHAR)
FROM customers
WHERE contact_id IN (SELECT contact_id FROM customers GROUP BY contact_id HAVING COUNT(*) > 1)
UNION ALL
SELECT DISTINCT table_name, 'allowed_values', row_id, column_name, value FROM (
    SELECT 'interactions' AS table_name, id AS row_id, 'channel' AS column_name, channel AS value
    FROM interactions WHERE channel NOT IN ('Email', 'Telegram', 'Slack', 'Phone', 'Meeting')
    UNION ALL SELECT 'leads', id, 'lead_score', lead_score
    FROM leads WHERE lead_score NOT IN ('Hot', 'Warm', 'Cold')
    UNION ALL SELECT 'leads', id, 'stage', stage
    FROM leads WHERE stage NOT IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost')
    UNION ALL SELECT 'customers', id, 'status', status
    FROM customers WHERE status NOT IN ('Active', 'Paused', 'Churned')
    UNION ALL SELECT 'customer_orders', id, 'status', status
    FROM customer_orders WHERE status NOT IN ('Pending', 'Paid', 'Refunded')
)
UNION ALL
SELECT 'customer_orders', 'range', id, 'amount', CAST(amount AS VARCHAR)
FROM customer_orders WHERE amount < 0
