-- Stays in a stage, ended by the contact's next valid move: count, contacts, total and longest.
WITH valid AS (
  SELECT contact_id, moved_at,
         LAG(new_stage) OVER w AS stage, LAG(moved_at) OVER w AS entered_at
  FROM stage_moves
  WHERE new_stage IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost')
  WINDOW w AS (PARTITION BY contact_id ORDER BY moved_at, move_id)
)
SELECT stage, CAST(COUNT(*) AS BIGINT) AS stays, CAST(COUNT(DISTINCT contact_id) AS BIGINT) AS contacts,
       CAST(SUM((epoch_us(moved_at) - epoch_us(entered_at)) // 1000000) AS BIGINT) AS total_dwell_seconds,
       CAST(MAX((epoch_us(moved_at) - epoch_us(entered_at)) // 1000000) AS BIGINT) AS max_dwell_seconds
FROM valid
WHERE entered_at IS NOT NULL
GROUP BY stage
