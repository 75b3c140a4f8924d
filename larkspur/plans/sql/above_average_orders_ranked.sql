-- Orders strictly above the exact mean amount (compared as amount * n > total).
SELECT id, customer_id, amount, status
FROM customer_orders
WHERE amount * (SELECT COUNT(*) FROM customer_orders) > (SELECT SUM(amount) FROM customer_orders)
ORDER BY amount DESC
