-- Consecutive valid stage moves per contact, counted by (from, to) pair.
WITH valid AS (
  SELECT contact_id, new_stage,
         LAG(new_stage) OVER (PARTITION BY contact_id ORDER BY moved_at, move_id) AS from_stage
  FROM stage_moves
  WHERE new_stage IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost')
)
SELECT from_stage, new_stage AS to_stage, CAST(COUNT(*) AS BIGINT) AS moves,
       CAST(COUNT(DISTINCT contact_id) AS BIGINT) AS contacts
FROM valid
GROUP BY from_stage, new_stage
