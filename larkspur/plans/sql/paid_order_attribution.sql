-- Paid orders of known customers, each credited to the contact's last interaction up to its time.
WITH paid AS (
    SELECT o.id AS order_id, k.contact_id, o.amount, o.created_at
    FROM customer_orders o JOIN customers k ON k.id = o.customer_id
    WHERE o.status = 'Paid'
),
credited AS (
    SELECT p.order_id, MAX({'at': i.received_at, 'id': i.id, 'channel': i.channel}) AS hit
    FROM paid p JOIN interactions i ON i.contact_id = p.contact_id AND i.received_at <= p.created_at
    WHERE i.channel IN ('Email', 'Telegram', 'Slack', 'Phone', 'Meeting')
    GROUP BY p.order_id
)
SELECT p.order_id, p.contact_id, p.amount, c.hit.id AS interaction_id, c.hit.channel AS channel
FROM paid p LEFT JOIN credited c USING (order_id)
