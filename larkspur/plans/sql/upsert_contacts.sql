-- Contacts after applying the accepted contact import batches in order.
WITH verdicts AS (
    SELECT batch_id,
           BOOL_OR(name IS NULL OR email IS NULL) OR COUNT(email) > COUNT(DISTINCT email) AS rejected
    FROM contact_imports
    GROUP BY batch_id
),
accepted AS (
    SELECT i.* FROM contact_imports i JOIN verdicts v USING (batch_id) WHERE NOT v.rejected
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY email ORDER BY loaded_at, batch_id, row_id) AS first_rank,
           ROW_NUMBER() OVER (PARTITION BY email ORDER BY loaded_at DESC, batch_id DESC, row_id DESC) AS last_rank
    FROM accepted
),
per_email AS (
    SELECT f.email, f.name, f.loaded_at AS first_loaded, f.batch_id AS first_batch, f.row_id AS first_row,
           l.company, l.phone, l.loaded_at AS last_loaded
    FROM ranked f JOIN ranked l ON l.email = f.email AND l.last_rank = 1
    WHERE f.first_rank = 1
),
fresh AS (
    SELECT p.* FROM per_email p WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.email = p.email)
)
SELECT c.id, c.name, c.email,
       CASE WHEN p.email IS NOT NULL THEN p.company ELSE c.company END AS company,
       CASE WHEN p.email IS NOT NULL THEN p.phone ELSE c.phone END AS phone,
       c.created_at,
       CASE WHEN p.email IS NOT NULL THEN p.last_loaded ELSE c.updated_at END AS updated_at
FROM contacts c LEFT JOIN per_email p ON p.email = c.email
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM contacts)
         + ROW_NUMBER() OVER (ORDER BY first_loaded, first_batch, first_row) AS id,
       name, email, company, phone, first_loaded AS created_at, last_loaded AS updated_at
FROM fresh
