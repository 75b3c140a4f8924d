-- Every company and phone that a contact's email has had, by stored contact and accepted import batches.
WITH accepted AS (
    SELECT batch_id FROM contact_imports GROUP BY batch_id
    HAVING COUNT(name) = COUNT(*) AND COUNT(email) = COUNT(*) AND COUNT(DISTINCT email) = COUNT(*)
),
known AS (
    SELECT email, company, phone, NULL AS batch_id, NULL AS valid_from FROM contacts
    QUALIFY ROW_NUMBER() OVER (PARTITION BY email ORDER BY id) = 1
    UNION ALL
    SELECT email, company, phone, batch_id, loaded_at FROM contact_imports WHERE batch_id IN (SELECT batch_id FROM accepted)
),
compared AS (
    SELECT *, ROW_NUMBER() OVER w AS place, LAG(company) OVER w AS old_company, LAG(phone) OVER w AS old_phone
    FROM known WINDOW w AS (PARTITION BY email ORDER BY valid_from NULLS FIRST, batch_id NULLS FIRST)
)
SELECT email, ROW_NUMBER() OVER w AS version, company, phone, batch_id, valid_from, LEAD(valid_from) OVER w AS valid_to
FROM compared
WHERE place = 1 OR company IS DISTINCT FROM old_company OR phone IS DISTINCT FROM old_phone
WINDOW w AS (PARTITION BY email ORDER BY valid_from NULLS FIRST, batch_id NULLS FIRST)
