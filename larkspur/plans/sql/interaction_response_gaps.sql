-- Time between consecutive interactions of a contact on the same channel.
WITH dated AS (
    SELECT DISTINCT id, contact_id, channel, received_at FROM interactions WHERE received_at IS NOT NULL
),
ordered AS (
    SELECT *, LAG(id) OVER w AS previous_id,
           (EPOCH_US(received_at) - EPOCH_US(LAG(received_at) OVER w)) / 1e6 AS gap_seconds
    FROM dated
    WINDOW w AS (PARTITION BY contact_id, channel ORDER BY received_at, id)
)
SELECT id, contact_id, channel, received_at, previous_id, gap_seconds
FROM ordered WHERE previous_id IS NOT NULL
