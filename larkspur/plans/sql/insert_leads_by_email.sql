-- Leads added from accepted lead import batches, ids above the existing ones.
WITH emails AS (
    SELECT email, MIN(id) AS contact_id FROM contacts WHERE email IS NOT NULL GROUP BY email
),
resolved AS (
    SELECT i.*, e.contact_id FROM lead_imports i LEFT JOIN emails e ON e.email = i.email
),
verdicts AS (
    SELECT batch_id,
           BOOL_OR(contact_id IS NULL
                   OR COALESCE(lead_score NOT IN ('Hot', 'Warm', 'Cold'), TRUE)
                   OR COALESCE(stage NOT IN ('New', 'Contacted', 'Qualified', 'Won', 'Lost'), TRUE)) AS rejected
    FROM resolved
    GROUP BY batch_id
)
SELECT r.row_id,
       (SELECT COALESCE(MAX(id), 0) FROM leads)
         + ROW_NUMBER() OVER (ORDER BY r.loaded_at, r.batch_id, r.row_id) AS id,
       r.contact_id, r.lead_score, r.stage, r.source,
       r.loaded_at AS created_at, r.loaded_at AS updated_at
FROM resolved r JOIN verdicts v USING (batch_id)
WHERE NOT v.rejected
