-- The first interaction of each lead's contact at or after the lead's creation.
WITH answered AS (
    SELECT l.id AS lead_id, l.contact_id, i.id AS interaction_id, i.channel,
           (EPOCH_US(i.received_at) - EPOCH_US(l.created_at)) / 1e6 AS wait_seconds,
           ROW_NUMBER() OVER (PARTITION BY l.id ORDER BY i.received_at, i.id) AS place
    FROM leads l LEFT JOIN interactions i ON i.contact_id = l.contact_id AND i.received_at >= l.created_at
)
SELECT lead_id, contact_id, interaction_id, channel, wait_seconds FROM answered WHERE place = 1
