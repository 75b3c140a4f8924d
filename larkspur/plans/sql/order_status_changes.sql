-- Status changes of orders, from reports in order of time; repeated reports of a status change nothing.
WITH valid AS (
    SELECT r.*, LAG(r.status) OVER (PARTITION BY order_id ORDER BY reported_at, report_id) AS from_status
    FROM order_status_reports r
    WHERE r.status IN ('Pending', 'Paid', 'Refunded') AND r.order_id IN (SELECT id FROM customer_orders)
)
SELECT report_id, order_id, from_status, status AS to_status, reported_at AS changed_at,
       LEAD(reported_at) OVER (PARTITION BY order_id ORDER BY reported_at, report_id) AS ended_at
FROM valid
WHERE from_status IS DISTINCT FROM status
