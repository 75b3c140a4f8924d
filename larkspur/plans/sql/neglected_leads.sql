-- Hot and Warm lead groups with no interactions.
SELECT c.name, l.lead_score, l.stage, CAST(COUNT(i.id) AS BIGINT) AS interaction_count
FROM leads l
JOIN contacts c ON c.id = l.contact_id
LEFT JOIN (SELECT DISTINCT id, contact_id FROM interactions) i ON i.contact_id = c.id
WHERE l.lead_score IN ('Hot', 'Warm')
GROUP BY c.name, l.lead_score, l.stage
HAVING COUNT(i.id) = 0
