-- 60 s windows every 30 s per run over the event log; latency picks are the
-- values at rank ceil(p * n) of the ok latencies; rounding half up.
WITH e AS (
  SELECT escenario, ts, outcome, latencia_ms, coalesce(outcome IN ('hit', 'miss_ok'), false) AS ok
  FROM metric_events WHERE ts IS NOT NULL AND ts > 0
),
w AS (
  SELECT e.*, s.k * 30 AS ws FROM e,
       LATERAL (SELECT unnest([floor(e.ts / 30)::BIGINT, floor(e.ts / 30)::BIGINT - 1]) AS k) s
  WHERE e.ts < s.k * 30 + 60
),
lat AS (
  SELECT escenario, ws, latencia_ms,
         row_number() OVER (PARTITION BY escenario, ws ORDER BY latencia_ms) AS r,
         count(*) OVER (PARTITION BY escenario, ws) AS n
  FROM w WHERE ok AND latencia_ms IS NOT NULL
),
pick AS (
  SELECT escenario, ws,
         max(CASE WHEN r = ceil(0.5 * n) THEN latencia_ms END) AS p50,
         max(CASE WHEN r = ceil(0.95 * n) THEN latencia_ms END) AS p95
  FROM lat GROUP BY ALL
),
agg AS (
  SELECT escenario, ws, count(*)::BIGINT AS total_events, count_if(ok)::BIGINT AS ok_events,
         count_if(outcome = 'hit')::BIGINT AS hit_events, count_if(outcome = 'miss_ok')::BIGINT AS miss_ok_events,
         count_if(outcome = 'retry')::BIGINT AS retry_events, count_if(outcome = 'dlq')::BIGINT AS dlq_count
  FROM w GROUP BY ALL
)
SELECT a.escenario,
       make_timestamp(a.ws * 1000000) AS window_start,
       make_timestamp((a.ws + 60) * 1000000) AS window_end,
       total_events, ok_events, hit_events, miss_ok_events, retry_events, dlq_count,
       round((ok_events / 1.0)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS throughput_per_min,
       round(p.p50::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS latency_p50_ms,
       round(p.p95::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS latency_p95_ms,
       CASE WHEN ok_events = 0 THEN 0.0 ELSE round((hit_events / ok_events)::DOUBLE::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE END AS hit_rate,
       round((retry_events / total_events)::DOUBLE::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS retry_rate,
       strftime(make_timestamp(a.ws * 1000000), '%Y-%m-%d %H:%M:%S') || '_' ||
       strftime(make_timestamp((a.ws + 60) * 1000000), '%Y-%m-%d %H:%M:%S') AS doc_id
FROM agg a LEFT JOIN pick p USING (escenario, ws)
