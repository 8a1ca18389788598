-- Run statistics over each run's events with ts <= each sample time, by brute force.
WITH s AS (SELECT DISTINCT escenario, sample_ts FROM offset_snapshots),
e AS (
  SELECT *, coalesce(outcome IN ('hit', 'miss_ok'), false) AS ok FROM metric_events WHERE ts IS NOT NULL AND ts <> 0
),
x AS (
  SELECT s.escenario, s.sample_ts, e.id, e.outcome, e.ok, e.retried, e.latencia_ms, e.ts
  FROM s LEFT JOIN e ON e.escenario = s.escenario AND e.ts <= epoch_us(s.sample_ts) / 1e6
),
base AS (
  SELECT escenario, sample_ts, count(ts) AS n, count_if(ok) AS okc, count_if(outcome = 'retry') AS rt,
         min(ts) AS tmin, max(ts) AS tmax,
         quantile_cont(CASE WHEN ok AND latencia_ms > 0 THEN latencia_ms END, 0.5) AS p50,
         quantile_cont(CASE WHEN ok AND latencia_ms > 0 THEN latencia_ms END, 0.95) AS p95
  FROM x GROUP BY escenario, sample_ts
),
ids AS (
  SELECT escenario, sample_ts, id,
         coalesce(bool_or(outcome = 'dlq'), false) AS dlq, coalesce(bool_or(outcome = 'retry'), false) AS r,
         coalesce(bool_or(ok AND coalesce(retried, false)), false) AS okr
  FROM x WHERE ts IS NOT NULL GROUP BY escenario, sample_ts, id
),
ida AS (
  SELECT escenario, sample_ts, count_if(id IS NOT NULL AND id <> '') AS cu, count_if(dlq) AS dc,
         count_if(okr AND NOT dlq) AS rec, count_if(okr OR r) AS rids
  FROM ids GROUP BY escenario, sample_ts
),
d AS (
  SELECT b.*, coalesce(cu, 0) AS cu, coalesce(dc, 0) AS dc, coalesce(rec, 0) AS rec, coalesce(rids, 0) AS rids,
         CASE WHEN tmax IS NULL OR tmax <= 0 THEN 1e-6 ELSE greatest(1e-6, tmax - tmin) END::DOUBLE AS dur
  FROM base b LEFT JOIN ida USING (escenario, sample_ts)
)
SELECT escenario, sample_ts,
  CASE WHEN n = 0 THEN 0.0 ELSE round((okc / dur)::VARCHAR::DECIMAL(38, 18), 3) END::DOUBLE AS throughput_ok_per_s,
  CASE WHEN n = 0 THEN 0.0 ELSE round(coalesce(p50, 0.0)::VARCHAR::DECIMAL(38, 18), 3) END::DOUBLE AS p50_ms,
  CASE WHEN n = 0 THEN 0.0 ELSE round(coalesce(p95, 0.0)::VARCHAR::DECIMAL(38, 18), 3) END::DOUBLE AS p95_ms,
  CASE WHEN n = 0 THEN 0.0 ELSE round((100.0 * rt / n)::DOUBLE::VARCHAR::DECIMAL(38, 18), 3) END::DOUBLE AS retry_rate_pct,
  CASE WHEN n = 0 THEN 0.0 ELSE round((100.0 * dc / greatest(1, cu))::DOUBLE::VARCHAR::DECIMAL(38, 18), 3) END::DOUBLE AS dlq_rate_pct,
  CASE WHEN n = 0 OR rids = 0 THEN 0.0 ELSE round((100.0 * rec / rids)::DOUBLE::VARCHAR::DECIMAL(38, 18), 3) END::DOUBLE AS recovery_rate_pct,
  okc::BIGINT AS ok_total, n::BIGINT AS total_eventos
FROM d
