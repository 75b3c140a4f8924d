-- Accept or reject every batch of the three import feeds against the given tables.
WITH emails AS (
  SELECT email, MIN(id) AS contact_id FROM contacts GROUP BY email
), one_customer AS (
  SELECT contact_id FROM customers GROUP BY contact_id HAVING COUNT(*) = 1
)
SELECT 'contact_imports' AS feed, batch_id, CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(loaded_at) AS loaded_at,
       COUNT(*) FILTER (WHERE name IS NULL OR email IS NULL) = 0
         AND COUNT(email) = COUNT(DISTINCT email) AS accepted
FROM contact_imports GROUP BY batch_id
UNION ALL
SELECT 'lead_imports', li.batch_id, CAST(COUNT(*) AS BIGINT), MIN(li.loaded_at),
       COUNT(*) FILTER (WHERE e.contact_id IS NULL
                           OR li.lead_score IS NULL OR li.lead_score NOT IN ('Hot', 'Warm', 'Cold')
                           OR li.stage IS NULL
                           OR li.stage NOT IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost')) = 0
FROM lead_imports li LEFT JOIN emails e ON e.email = li.email
GROUP BY li.batch_id
UNION ALL
SELECT 'order_imports', oi.batch_id, CAST(COUNT(*) AS BIGINT), MIN(oi.loaded_at),
       COUNT(*) FILTER (WHERE oc.contact_id IS NULL
                           OR oi.amount IS NULL OR oi.amount < 0
                           OR abs(round(oi.amount, 2)) > 99999999.99
                           OR oi.status IS NULL
                           OR oi.status NOT IN ('Pending', 'Paid', 'Refunded')) = 0
FROM order_imports oi
LEFT JOIN emails e ON e.email = oi.email
LEFT JOIN one_customer oc ON oc.contact_id = e.contact_id
GROUP BY oi.batch_id
