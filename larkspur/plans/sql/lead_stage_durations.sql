-- Seconds every lead spent in every stage, between its creation and the given time.
WITH steps AS (
    SELECT l.id AS lead_id, l.created_at, c.old_stage, c.new_stage, c.changed_at,
           ROW_NUMBER() OVER w AS n,
           LEAD(c.changed_at) OVER w AS next_at
    FROM leads l JOIN lead_stage_log c ON c.lead_id = l.id
    WINDOW w AS (PARTITION BY l.id ORDER BY c.changed_at, c.change_id)
),
stays AS (
    SELECT lead_id, created_at, new_stage AS stage, changed_at AS since, next_at AS until FROM steps
    UNION ALL SELECT lead_id, created_at, old_stage, created_at, changed_at FROM steps WHERE n = 1
    UNION ALL SELECT id, created_at, stage, created_at, NULL FROM leads
    WHERE id NOT IN (SELECT lead_id FROM lead_stage_log)
),
clipped AS (
    SELECT lead_id, stage,
           EPOCH_US(LEAST(COALESCE(until, TIMESTAMPTZ '2026-07-01 00:00:00+00'), TIMESTAMPTZ '2026-07-01 00:00:00+00'))
           - EPOCH_US(GREATEST(since, created_at)) AS micros
    FROM stays
)
SELECT lead_id, stage, CAST(SUM(micros) AS DOUBLE) / 1e6 AS seconds
FROM clipped WHERE micros > 0
GROUP BY lead_id, stage
