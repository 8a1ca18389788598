-- Outcome counts and ok-latency percentiles per run and query type.
SELECT escenario, coalesce(tipo, 'unknown') AS tipo, count(*)::BIGINT AS total,
       count_if(outcome = 'hit')::BIGINT AS hit, count_if(outcome = 'miss_ok')::BIGINT AS miss_ok,
       count_if(outcome = 'retry')::BIGINT AS retry, count_if(outcome = 'dlq')::BIGINT AS dlq,
       coalesce(quantile_cont(CASE WHEN outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 THEN latencia_ms END, 0.5), 0.0)::DOUBLE AS p50_ms,
       coalesce(quantile_cont(CASE WHEN outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 THEN latencia_ms END, 0.95), 0.0)::DOUBLE AS p95_ms
FROM metric_events GROUP BY ALL
