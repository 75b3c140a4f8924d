-- Lead groups by name, score and stage with their lead-interaction pair count.
SELECT c.name, l.lead_score, l.stage, CAST(COUNT(i.id) AS BIGINT) AS interaction_count
FROM leads l
JOIN contacts c ON c.id = l.contact_id
LEFT JOIN (SELECT DISTINCT id, contact_id FROM interactions) i ON i.contact_id = c.id
GROUP BY c.name, l.lead_score, l.stage
ORDER BY interaction_count
