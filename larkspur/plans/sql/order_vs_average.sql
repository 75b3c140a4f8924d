-- Every order against the mean amount rounded to cents, halves away from zero,
-- computed in whole cents: floor((2|c| + n) / 2n) with the sign of the total.
WITH stats AS (
    SELECT CAST(SUM(amount) * 100 AS HUGEINT) AS cents, COUNT(*) AS n
    FROM customer_orders
),
mean AS (
    SELECT CAST(SIGN(cents) * ((2 * ABS(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS m
    FROM stats
    WHERE n > 0
)
SELECT o.id, o.description, o.amount,
       CAST(m.m AS DECIMAL(14, 2)) AS avg_amount,
       CAST(o.amount - m.m AS DECIMAL(15, 2)) AS diff_from_avg
FROM customer_orders o, mean m
ORDER BY diff_from_avg DESC
