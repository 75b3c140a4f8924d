-- Exact names held by two or more contacts.
SELECT name, CAST(COUNT(*) AS BIGINT) AS contacts
FROM contacts
GROUP BY name
HAVING COUNT(*) > 1
