-- The newest interaction per contact_id; a null time is newest, ties to the higher id.
SELECT contact_id, id, channel, received_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id
                                 ORDER BY received_at DESC NULLS FIRST, id DESC) AS rn
    FROM interactions
    WHERE contact_id IS NOT NULL
)
WHERE rn = 1
