-- Orders added from accepted order import batches, money rounded to cents.
WITH emails AS (
    SELECT email, MIN(id) AS contact_id FROM contacts WHERE email IS NOT NULL GROUP BY email
),
owners AS (
    SELECT contact_id, COUNT(*) AS customer_rows, MIN(id) AS customer_id FROM customers GROUP BY contact_id
),
resolved AS (
    SELECT i.*, e.contact_id, o.customer_rows, o.customer_id, ROUND(i.amount, 2) AS rounded
    FROM order_imports i
    LEFT JOIN emails e ON e.email = i.email
    LEFT JOIN owners o ON o.contact_id = e.contact_id
),
verdicts AS (
    SELECT batch_id,
           BOOL_OR(contact_id IS NULL
                   OR COALESCE(customer_rows, 0) <> 1
                   OR amount IS NULL OR amount < 0 OR ABS(rounded) > 99999999.99
                   OR COALESCE(status NOT IN ('Pending', 'Paid', 'Refunded'), TRUE)) AS rejected
    FROM resolved
    GROUP BY batch_id
)
SELECT r.row_id,
       (SELECT COALESCE(MAX(id), 0) FROM customer_orders)
         + ROW_NUMBER() OVER (ORDER BY r.loaded_at, r.batch_id, r.row_id) AS id,
       r.customer_id, r.description, CAST(r.rounded AS DECIMAL(10, 2)) AS amount, r.status,
       r.loaded_at AS created_at, r.loaded_at AS updated_at
FROM resolved r JOIN verdicts v USING (batch_id)
WHERE NOT v.rejected
