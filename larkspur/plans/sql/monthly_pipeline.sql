-- Leads per stage at the start of every UTC month, up to the given time.
WITH months AS (
    SELECT CAST(m AS DATE) AS month, m AT TIME ZONE 'UTC' AS instant
    FROM GENERATE_SERIES(
        (SELECT DATE_TRUNC('month', MIN(created_at) AT TIME ZONE 'UTC') FROM leads),
        TIMESTAMP '2026-07-01 00:00:00', INTERVAL 1 MONTH) AS g(m)
),
steps AS (
    SELECT lead_id, old_stage, new_stage, changed_at, ROW_NUMBER() OVER w AS place, LEAD(changed_at) OVER w AS next_at
    FROM lead_stage_log WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
),
stays AS (
    SELECT lead_id, new_stage AS stage, changed_at AS since, next_at AS until FROM steps
    UNION ALL SELECT lead_id, old_stage, NULL, changed_at FROM steps WHERE place = 1
    UNION ALL SELECT id, stage, NULL, NULL FROM leads WHERE id NOT IN (SELECT lead_id FROM lead_stage_log)
)
SELECT month, s.stage, COUNT(*) AS leads
FROM leads l JOIN stays s ON s.lead_id = l.id
JOIN months ON l.created_at <= instant AND COALESCE(since <= instant, TRUE) AND COALESCE(until > instant, TRUE)
GROUP BY month, s.stage
