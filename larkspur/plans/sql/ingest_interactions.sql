-- Each landed interaction id once, kept when its contact exists and its channel is allowed.
SELECT DISTINCT i.id, i.contact_id, i.channel, i.notes, i.received_at
FROM interactions i
WHERE EXISTS (SELECT 1 FROM contacts c WHERE c.id = i.contact_id)
  AND (i.channel IS NULL OR i.channel IN ('Email', 'Telegram', 'Slack', 'Phone', 'Meeting'))
