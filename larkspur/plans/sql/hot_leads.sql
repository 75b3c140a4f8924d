-- Leads scored exactly Hot with the contact's name and email.
SELECT c.name, c.email, l.stage, l.source
FROM leads l
JOIN contacts c ON c.id = l.contact_id
WHERE l.lead_score = 'Hot'
