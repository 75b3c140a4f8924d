-- The 10 contacts with the most distinct interactions, ties to the lower id.
SELECT c.id AS contact_id, c.name, CAST(COUNT(DISTINCT i.id) AS BIGINT) AS interactions
FROM contacts c
LEFT JOIN interactions i ON i.contact_id = c.id
GROUP BY c.id, c.name
ORDER BY interactions DESC, contact_id
LIMIT 10
