-- Orders per customer as a left join and a group.
SELECT c.id, c.contact_id, COUNT(o.id) AS order_count
FROM customers c
LEFT JOIN customer_orders o ON o.customer_id = c.id
GROUP BY c.id, c.contact_id
