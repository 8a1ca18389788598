-- Posted events with their UTC event time (ts rounded to the microsecond, or the ingestion clock).
SELECT seq, escenario, id, consumer_id, tipo, zona, outcome, retry_count, retried, latencia_ms, created_at, ts,
       coalesce(make_timestamp(round(ts * 1000000)::BIGINT), TIMESTAMP '2026-04-01 00:00:00') AS event_time
FROM metric_events
