-- Every lead of a known contact, newest update first.
SELECT c.name, l.lead_score, l.stage, l.updated_at
FROM leads l
JOIN contacts c ON c.id = l.contact_id
ORDER BY l.updated_at DESC NULLS FIRST, l.id DESC
