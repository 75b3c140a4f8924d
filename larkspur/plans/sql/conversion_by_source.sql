-- Per stored source: leads, Won leads, leads whose contact is a customer, win rate.
SELECT l.source, CAST(COUNT(*) AS BIGINT) AS leads,
       CAST(COUNT(*) FILTER (WHERE l.stage = 'Won') AS BIGINT) AS won,
       CAST(COUNT(*) FILTER (WHERE l.contact_id IN (SELECT contact_id FROM customers)) AS BIGINT)
           AS promoted,
       CAST(COUNT(*) FILTER (WHERE l.stage = 'Won') AS DOUBLE) / COUNT(*) AS won_rate
FROM leads l
GROUP BY l.source
