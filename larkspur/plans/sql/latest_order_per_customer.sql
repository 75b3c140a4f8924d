-- The newest order of each known customer with a known contact.
SELECT customer_id, name, description, amount, created_at
FROM (
    SELECT o.customer_id, ct.name, o.description, o.amount, o.created_at,
           ROW_NUMBER() OVER (PARTITION BY o.customer_id
                              ORDER BY o.created_at DESC NULLS FIRST, o.id DESC) AS rn
    FROM customer_orders o
    JOIN customers c ON o.customer_id = c.id
    JOIN contacts ct ON c.contact_id = ct.id
)
WHERE rn = 1
ORDER BY customer_id
