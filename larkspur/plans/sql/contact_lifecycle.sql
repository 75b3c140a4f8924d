-- The first time of every step of every contact, from an interaction to a payment.
WITH begun AS (
    SELECT l.id, l.contact_id, l.created_at,
           COALESCE((SELECT MIN({'moment': changed_at, 'id': change_id, 'stage': old_stage}).stage FROM lead_stage_log
                     WHERE lead_id = l.id),
                    CASE WHEN l.id NOT IN (SELECT lead_id FROM lead_stage_log) THEN l.stage END) AS began_as
    FROM leads l
),
won AS (
    SELECT contact_id, created_at AS moment FROM begun WHERE began_as = 'Won'
    UNION ALL SELECT l.contact_id, g.changed_at
    FROM leads l JOIN lead_stage_log g ON g.lead_id = l.id WHERE g.new_stage = 'Won'
),
bought AS (
    SELECT k.contact_id, o.id, o.created_at FROM customers k JOIN customer_orders o ON o.customer_id = k.id
),
i AS (SELECT contact_id, MIN(received_at) AS moment FROM interactions GROUP BY contact_id),
l AS (SELECT contact_id, MIN(created_at) AS moment FROM leads GROUP BY contact_id),
w AS (SELECT contact_id, MIN(moment) AS moment FROM won GROUP BY contact_id),
k AS (SELECT contact_id, MIN(since) AS moment FROM customers GROUP BY contact_id),
o AS (SELECT contact_id, MIN(created_at) AS moment FROM bought GROUP BY contact_id),
p AS (SELECT b.contact_id, MIN(r.reported_at) AS moment FROM bought b JOIN order_status_reports r ON r.order_id = b.id
      WHERE r.status = 'Paid' GROUP BY b.contact_id)
SELECT c.id AS contact_id, i.moment AS first_interaction_at, l.moment AS first_lead_at, w.moment AS first_won_at,
       k.moment AS customer_since, o.moment AS first_order_at, p.moment AS first_paid_at
FROM contacts c
LEFT JOIN i ON i.contact_id = c.id LEFT JOIN l ON l.contact_id = c.id LEFT JOIN w ON w.contact_id = c.id
LEFT JOIN k ON k.contact_id = c.id LEFT JOIN o ON o.contact_id = c.id LEFT JOIN p ON p.contact_id = c.id
