-- Customer ids whose exact mean amount exceeds 100, the mean rounded in whole cents.
WITH stats AS (
    SELECT customer_id, SUM(amount) AS total, COUNT(*) AS n,
           CAST(SUM(amount) * 100 AS HUGEINT) AS cents
    FROM customer_orders
    GROUP BY customer_id
)
SELECT customer_id,
       CAST(CAST(SIGN(cents) * ((2 * ABS(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(14, 2)) AS avg_total
FROM stats
WHERE total > 100 * n
ORDER BY total / n DESC
