-- Emails repeated in contacts or within one contact import batch (exact match).
SELECT 'contacts' AS scope, email, COUNT(*) AS copies
FROM contacts WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT CAST(batch_id AS VARCHAR), email, COUNT(*)
FROM contact_imports WHERE email IS NOT NULL
GROUP BY batch_id, email HAVING COUNT(*) > 1
