-- Names none of whose contacts has an interaction.
SELECT c.name, CAST(COUNT(i.id) AS BIGINT) AS interaction_count
FROM contacts c
LEFT JOIN interactions i ON i.contact_id = c.id
GROUP BY c.name
HAVING COUNT(i.id) = 0
