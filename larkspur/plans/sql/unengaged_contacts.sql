-- Contacts with no interaction.
SELECT c.id, c.name, c.email
FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.contact_id = c.id)
