-- All orders with status exactly Paid.
SELECT * FROM customer_orders WHERE status = 'Paid'
