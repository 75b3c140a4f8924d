-- Money received and refunded per month in which it happened.
WITH paid AS (
    SELECT o.id, o.amount, MIN({'moment': r.reported_at, 'id': r.report_id}) AS moment
    FROM customer_orders o JOIN order_status_reports r ON r.order_id = o.id
    WHERE r.status = 'Paid' GROUP BY o.id, o.amount
),
refunded AS (
    SELECT p.id, p.amount, MIN(r.reported_at) AS moment
    FROM paid p JOIN order_status_reports r ON r.order_id = p.id
    WHERE r.status = 'Refunded' AND {'moment': r.reported_at, 'id': r.report_id} > p.moment
    GROUP BY p.id, p.amount
),
moves AS (
    SELECT CAST(DATE_TRUNC('month', moment.moment) AS DATE) AS month, 1 AS paid, amount AS paid_amount, 0 AS refunded,
           0.00 AS refunded_amount FROM paid
    UNION ALL SELECT CAST(DATE_TRUNC('month', moment) AS DATE), 0, 0.00, 1, amount FROM refunded
)
SELECT month, CAST(SUM(paid) AS BIGINT) AS paid_orders, CAST(SUM(paid_amount) AS DECIMAL(20, 2)) AS paid_amount,
       CAST(SUM(refunded) AS BIGINT) AS refunded_orders,
       CAST(SUM(refunded_amount) AS DECIMAL(20, 2)) AS refunded_amount,
       CAST(SUM(paid_amount) - SUM(refunded_amount) AS DECIMAL(20, 2)) AS net_amount
FROM moves GROUP BY month
