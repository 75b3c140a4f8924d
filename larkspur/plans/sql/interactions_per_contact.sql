-- Distinct interactions per exact contact name, zeros included.
SELECT c.name, CAST(COUNT(DISTINCT i.id) AS BIGINT) AS interaction_count
FROM contacts c
LEFT JOIN interactions i ON i.contact_id = c.id
GROUP BY c.name
ORDER BY interaction_count DESC
