-- Distinct interaction ids per contact_id, unknown contacts included.
SELECT contact_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS interactions
FROM interactions
GROUP BY contact_id
