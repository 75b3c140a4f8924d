-- Won leads whose contact has no customer record.
SELECT l.id, l.contact_id, l.updated_at
FROM leads l
WHERE l.stage = 'Won'
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.contact_id = l.contact_id)
