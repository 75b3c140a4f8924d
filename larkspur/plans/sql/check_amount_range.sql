-- Orders with a negative amount.
SELECT id, amount FROM customer_orders WHERE amount < 0
