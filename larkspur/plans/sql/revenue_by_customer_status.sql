-- Customers, orders and exact revenue per stored customer status.
SELECT c.status, CAST(COUNT(DISTINCT c.id) AS BIGINT) AS customers,
       CAST(COUNT(o.id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.amount), 0) AS DECIMAL(20, 2)) AS total_amount,
       CAST(COALESCE(SUM(o.amount) FILTER (WHERE o.status = 'Paid'), 0) AS DECIMAL(20, 2)) AS paid_total
FROM customers c
LEFT JOIN customer_orders o ON o.customer_id = c.id
GROUP BY c.status
