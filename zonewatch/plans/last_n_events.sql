-- The 100 events with the largest seq, oldest first.
SELECT seq, escenario, id, consumer_id, tipo, zona, outcome, retry_count, retried, latencia_ms, created_at, ts
FROM metric_events ORDER BY seq DESC LIMIT 100
