-- Leads and distinct contacts per stored source and stage.
SELECT source, stage, CAST(COUNT(*) AS BIGINT) AS leads,
       CAST(COUNT(DISTINCT contact_id) AS BIGINT) AS contacts
FROM leads
GROUP BY source, stage
