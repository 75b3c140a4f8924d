-- Customers with no Paid order, with their order count of any status.
SELECT c.id, c.contact_id,
       CAST((SELECT COUNT(*) FROM customer_orders o WHERE o.customer_id = c.id) AS BIGINT) AS order_count
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.customer_id = c.id AND o.status = 'Paid')
