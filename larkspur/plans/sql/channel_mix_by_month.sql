-- Distinct interactions and contacts per UTC month of received_at and stored channel.
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, channel,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS interactions,
       CAST(COUNT(DISTINCT contact_id) AS BIGINT) AS contacts
FROM interactions
GROUP BY 1, 2
