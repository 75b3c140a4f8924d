-- Emails equal after trimming white space and lower-casing, held by two or more contacts.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
       CAST(COUNT(*) AS BIGINT) AS contacts, MIN(id) AS first_id
FROM contacts
GROUP BY 1
HAVING COUNT(*) > 1
