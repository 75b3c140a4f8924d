-- Order count and exact amount per UTC month of created_at and stored status.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(amount) AS DECIMAL(20, 2)) AS total_amount
FROM customer_orders
GROUP BY 1, 2
