-- Contacts with at least one interaction.
SELECT id, name, email
FROM contacts
WHERE id IN (SELECT contact_id FROM interactions)
