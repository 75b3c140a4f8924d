-- Distinct interaction ids per UTC hour of received_at and stored channel.
SELECT date_trunc('hour', received_at) AS hour_start, channel,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS interactions
FROM interactions
WHERE received_at IS NOT NULL
GROUP BY 1, 2
