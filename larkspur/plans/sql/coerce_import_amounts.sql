-- Imported amounts rounded to cents, halves away from zero, with a verdict.
SELECT row_id,
       CASE WHEN amount IS NOT NULL AND ABS(ROUND(amount, 2)) <= 99999999.99
            THEN CAST(ROUND(amount, 2) AS DECIMAL(10, 2)) END AS amount,
       CASE WHEN amount IS NULL THEN 'missing'
            WHEN ABS(ROUND(amount, 2)) > 99999999.99 THEN 'too_large'
            ELSE 'ok' END AS verdict
FROM order_imports
