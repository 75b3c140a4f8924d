-- Active customers whose contact has not interacted in the 90 days before 2026-07-01.
SELECT c.id, c.contact_id, l.last_received_at
FROM customers c
LEFT JOIN (SELECT contact_id, MAX(received_at) AS last_received_at
           FROM interactions GROUP BY contact_id) l ON l.contact_id = c.contact_id
WHERE c.status = 'Active'
  AND (l.last_received_at IS NULL
       OR l.last_received_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY)
