-- Leads after applying each contact's last valid stage move.
WITH last_moves AS (
    SELECT contact_id, new_stage, moved_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY moved_at DESC, move_id DESC) AS rn
        FROM stage_moves
        WHERE new_stage IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost')
    )
    WHERE rn = 1
)
SELECT l.id, l.contact_id, l.lead_score,
       CASE WHEN m.contact_id IS NOT NULL THEN m.new_stage ELSE l.stage END AS stage,
       l.source, l.created_at,
       CASE WHEN m.contact_id IS NOT NULL THEN m.moved_at ELSE l.updated_at END AS updated_at
FROM leads l LEFT JOIN last_moves m ON m.contact_id = l.contact_id
