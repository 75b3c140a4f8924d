-- Every lead of a known contact with its contact's distinct interaction count.
WITH counts AS (
    SELECT contact_id, COUNT(DISTINCT id) AS n
    FROM interactions
    GROUP BY contact_id
)
SELECT c.name, l.lead_score, l.stage, CAST(COALESCE(ic.n, 0) AS BIGINT) AS n_interactions
FROM leads l
JOIN contacts c ON c.id = l.contact_id
LEFT JOIN counts ic ON ic.contact_id = l.contact_id
ORDER BY l.lead_score DESC, l.id
