-- Volume, hit rate, retry rate and ok latency per run and zone.
WITH g AS (
  SELECT escenario, coalesce(zona, 'unknown') AS zona, count(*)::BIGINT AS events,
         count_if(outcome IN ('hit', 'miss_ok'))::BIGINT AS ok_events,
         count_if(outcome = 'hit') AS hits, count_if(outcome = 'retry') AS retries,
         coalesce(quantile_cont(CASE WHEN outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 THEN latencia_ms END, 0.5), 0.0)::DOUBLE AS p50_ms,
         coalesce(quantile_cont(CASE WHEN outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 THEN latencia_ms END, 0.95), 0.0)::DOUBLE AS p95_ms
  FROM metric_events GROUP BY ALL
)
SELECT escenario, zona, events, ok_events,
       CASE WHEN ok_events = 0 THEN 0.0 ELSE hits / ok_events END::DOUBLE AS hit_rate,
       (retries / events)::DOUBLE AS retry_rate, p50_ms, p95_ms
FROM g
