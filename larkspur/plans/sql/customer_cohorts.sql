-- Customers per month of since: count, buyers, revenue and paid revenue.
SELECT CAST(date_trunc('month', c.since) AS DATE) AS cohort,
       CAST(COUNT(DISTINCT c.id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(o.amount), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(COALESCE(SUM(o.amount) FILTER (WHERE o.status = 'Paid'), 0) AS DECIMAL(20, 2)) AS paid_revenue
FROM customers c
LEFT JOIN customer_orders o ON o.customer_id = c.id
GROUP BY 1
