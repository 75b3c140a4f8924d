-- Orders strictly above the exact mean amount, with their description.
SELECT id, description, amount
FROM customer_orders
WHERE amount * (SELECT COUNT(*) FROM customer_orders) > (SELECT SUM(amount) FROM customer_orders)
