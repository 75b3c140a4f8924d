-- Rows refused when the stored tables are inserted row by row into an empty CRM, with the first rule broken.
WITH c AS (
    SELECT id, email, CASE WHEN name IS NULL OR email IS NULL THEN 'not_null' END AS rule FROM contacts
),
contacts_in AS (
    SELECT id, COALESCE(rule, CASE WHEN id <> MIN(CASE WHEN rule IS NULL THEN id END) OVER (PARTITION BY email)
                                   THEN 'unique' END) AS rule
    FROM c
),
interactions_in AS (
    SELECT DISTINCT i.id, CASE WHEN i.contact_id IS NULL THEN 'not_null'
        WHEN channel NOT IN ('Email', 'Telegram', 'Slack', 'Phone', 'Meeting') THEN 'allowed_values'
        WHEN p.id IS NULL THEN 'foreign_key' END AS rule
    FROM interactions i LEFT JOIN contacts_in p ON p.id = i.contact_id AND p.rule IS NULL
),
leads_in AS (
    SELECT l.id, CASE WHEN l.contact_id IS NULL OR lead_score IS NULL OR stage IS NULL THEN 'not_null'
        WHEN lead_score NOT IN ('Hot', 'Warm', 'Cold')
          OR stage NOT IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost') THEN 'allowed_values'
        WHEN p.id IS NULL THEN 'foreign_key' END AS rule
    FROM leads l LEFT JOIN contacts_in p ON p.id = l.contact_id AND p.rule IS NULL
),
u AS (
    SELECT k.id, k.contact_id, CASE WHEN k.contact_id IS NULL OR status IS NULL THEN 'not_null'
        WHEN status NOT IN ('Active', 'Paused', 'Churned') THEN 'allowed_values'
        WHEN p.id IS NULL THEN 'foreign_key' END AS rule
    FROM customers k LEFT JOIN contacts_in p ON p.id = k.contact_id AND p.rule IS NULL
),
customers_in AS (
    SELECT id, COALESCE(rule, CASE WHEN id <> MIN(CASE WHEN rule IS NULL THEN id END) OVER (PARTITION BY contact_id)
                                   THEN 'unique' END) AS rule
    FROM u
),
orders_in AS (
    SELECT o.id, CASE WHEN o.customer_id IS NULL OR amount IS NULL OR status IS NULL THEN 'not_null'
        WHEN status NOT IN ('Pending', 'Paid', 'Refunded') THEN 'allowed_values'
        WHEN amount < 0 THEN 'range'
        WHEN p.id IS NULL THEN 'foreign_key' END AS rule
    FROM customer_orders o LEFT JOIN customers_in p ON p.id = o.customer_id AND p.rule IS NULL
)
SELECT 'contacts' AS table_name, id AS row_id, rule FROM contacts_in WHERE rule IS NOT NULL
UNION ALL SELECT 'interactions', id, rule FROM interactions_in WHERE rule IS NOT NULL
UNION ALL SELECT 'leads', id, rule FROM leads_in WHERE rule IS NOT NULL
UNION ALL SELECT 'customers', id, rule FROM customers_in WHERE rule IS NOT NULL
UNION ALL SELECT 'customer_orders', id, rule FROM orders_in WHERE rule IS NOT NULL
