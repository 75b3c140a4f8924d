-- Every stored order row, unchanged.
SELECT id, customer_id, description, amount, status, created_at, updated_at FROM customer_orders
