-- Whole-run statistics of the metric event log, per run.
WITH e AS (SELECT *, coalesce(outcome IN ('hit', 'miss_ok'), false) AS ok FROM metric_events),
base AS (
  SELECT escenario, count(*)::BIGINT AS total_eventos,
         count_if(ok)::BIGINT AS okc, count_if(outcome = 'retry')::BIGINT AS retries,
         min(CASE WHEN ts <> 0 THEN ts END) AS tmin, max(CASE WHEN ts <> 0 THEN ts END) AS tmax,
         quantile_cont(CASE WHEN ok AND latencia_ms > 0 THEN latencia_ms END, 0.5) AS p50,
         quantile_cont(CASE WHEN ok AND latencia_ms > 0 THEN latencia_ms END, 0.95) AS p95
  FROM e GROUP BY escenario
),
ids AS (
  SELECT escenario, id,
         coalesce(bool_or(outcome = 'dlq'), false) AS dlq,
         coalesce(bool_or(outcome = 'retry'), false) AS r,
         coalesce(bool_or(ok AND coalesce(retried, false)), false) AS okr
  FROM e GROUP BY escenario, id
),
ida AS (
  SELECT escenario,
         count_if(id IS NOT NULL AND id <> '')::BIGINT AS cu,
         count_if(dlq)::BIGINT AS dlq_count,
         count_if(okr AND NOT dlq)::BIGINT AS rec,
         count_if(okr OR r)::BIGINT AS rids
  FROM ids GROUP BY escenario
),
d AS (
  SELECT *, CASE WHEN tmax IS NULL OR tmax <= 0 THEN 1e-6 ELSE greatest(1e-6, tmax - tmin) END::DOUBLE AS dur
  FROM base
)
SELECT d.escenario, total_eventos, cu AS consultas_unicas, dur AS duracion_s,
       okc / dur AS throughput_ok_per_s,
       coalesce(p50, 0.0)::DOUBLE AS p50_ms, coalesce(p95, 0.0)::DOUBLE AS p95_ms,
       100.0::DOUBLE * retries / total_eventos AS retry_rate_pct,
       dlq_count, 100.0::DOUBLE * dlq_count / greatest(1, cu) AS dlq_rate_pct,
       rec AS recovered_count,
       CASE WHEN rids = 0 THEN 0.0 ELSE 100.0::DOUBLE * rec / rids END::DOUBLE AS recovery_rate_pct
FROM d JOIN ida USING (escenario)
