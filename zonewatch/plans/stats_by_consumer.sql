-- Volume, ok throughput, latency and ok share per run and consumer.
WITH g AS (
  SELECT escenario, consumer_id, count(*)::BIGINT AS events,
         count_if(outcome IN ('hit', 'miss_ok'))::BIGINT AS ok_events,
         min(CASE WHEN ts <> 0 THEN ts END) AS tmin, max(CASE WHEN ts <> 0 THEN ts END) AS tmax,
         coalesce(quantile_cont(CASE WHEN outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 THEN latencia_ms END, 0.5), 0.0)::DOUBLE AS p50_ms,
         coalesce(quantile_cont(CASE WHEN outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 THEN latencia_ms END, 0.95), 0.0)::DOUBLE AS p95_ms
  FROM metric_events GROUP BY ALL
),
d AS (SELECT *, CASE WHEN tmax IS NULL OR tmax <= 0 THEN 1e-6 ELSE greatest(1e-6, tmax - tmin) END::DOUBLE AS dur,
             sum(ok_events) OVER (PARTITION BY escenario) AS run_ok FROM g)
SELECT escenario, consumer_id, events, ok_events, dur AS duracion_s, ok_events / dur AS throughput_ok_per_s,
       p50_ms, p95_ms, CASE WHEN run_ok = 0 THEN 0.0 ELSE ok_events / run_ok END::DOUBLE AS ok_share
FROM d
