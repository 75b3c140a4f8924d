-- Category values outside their allow-lists; nulls pass, copies count once.
SELECT DISTINCT table_name, row_id, column_name, value FROM (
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
