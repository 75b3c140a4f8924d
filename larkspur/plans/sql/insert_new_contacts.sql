-- Imported contacts inserted one by one: the first complete row of an email no contact has is accepted.
WITH judged AS (
    SELECT row_id, loaded_at,
           CASE WHEN name IS NULL THEN 'missing_name' WHEN email IS NULL THEN 'missing_email'
                WHEN email IN (SELECT email FROM contacts WHERE email IS NOT NULL)
                  OR ROW_NUMBER() OVER (PARTITION BY email, name IS NULL ORDER BY loaded_at, row_id) > 1
                THEN 'repeated_email' END AS reason
    FROM contact_imports
)
SELECT row_id, reason,
       CASE WHEN reason IS NULL
            THEN (SELECT COALESCE(MAX(id), 0) FROM contacts)
                 + ROW_NUMBER() OVER (PARTITION BY reason ORDER BY loaded_at, row_id) END AS id
FROM judged
