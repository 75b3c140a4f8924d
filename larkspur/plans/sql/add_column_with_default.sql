-- Customers widened with updated_at set to the given time.
SELECT id, contact_id, since, status, created_at, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM customers
