-- The 10 customers with the largest order totals, ties to the lower id.
SELECT c.id, ct.name,
       CAST(COALESCE((SELECT SUM(o.amount) FROM customer_orders o WHERE o.customer_id = c.id), 0)
            AS DECIMAL(20, 2)) AS lifetime_value
FROM customers c
LEFT JOIN contacts ct ON ct.id = c.contact_id
ORDER BY lifetime_value DESC, c.id
LIMIT 10
