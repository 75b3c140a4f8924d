-- New customers for contacts with a Won lead that are not customers yet.
WITH fresh AS (
    SELECT DISTINCT l.contact_id
    FROM leads l
    WHERE l.stage = 'Won'
      AND EXISTS (SELECT 1 FROM contacts c WHERE c.id = l.contact_id)
      AND NOT EXISTS (SELECT 1 FROM customers cu WHERE cu.contact_id = l.contact_id)
)
SELECT contact_id,
       (SELECT COALESCE(MAX(id), 0) FROM customers) + ROW_NUMBER() OVER (ORDER BY contact_id) AS id,
       DATE '2026-07-01' AS since, 'Active' AS status,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM fresh
