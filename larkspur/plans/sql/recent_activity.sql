-- The newest five interactions of known contacts; copies of an id count once.
SELECT c.name, i.channel, i.notes, i.received_at
FROM (SELECT DISTINCT id, contact_id, channel, notes, received_at FROM interactions) i
JOIN contacts c ON c.id = i.contact_id
ORDER BY i.received_at DESC NULLS FIRST, i.id DESC
LIMIT 5
