-- Contacts held by two or more customer rows.
SELECT contact_id, COUNT(*) AS customers
FROM customers
GROUP BY contact_id
HAVING COUNT(*) > 1
