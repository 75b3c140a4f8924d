-- All orders of customer 42.
SELECT * FROM customer_orders WHERE customer_id = 42
