-- One record per run and request id: attempts, first/last usable time, final outcome, fate.
WITH e AS (SELECT *, CASE WHEN ts <> 0 THEN ts END AS uts FROM metric_events WHERE id IS NOT NULL AND id <> ''),
last AS (
  SELECT escenario, id, outcome AS final_outcome,
         row_number() OVER (PARTITION BY escenario, id ORDER BY uts DESC, seq DESC) AS rn
  FROM e WHERE uts IS NOT NULL
)
SELECT e.escenario, e.id, count(*)::BIGINT AS events, min(uts) AS first_ts, max(uts) AS last_ts,
       any_value(l.final_outcome) AS final_outcome,
       coalesce(bool_or(outcome = 'dlq'), false) AS dead_lettered,
       coalesce(bool_or(outcome IN ('hit', 'miss_ok') AND coalesce(retried, false)), false)
         AND NOT coalesce(bool_or(outcome = 'dlq'), false) AS recovered
FROM e LEFT JOIN last l ON l.escenario = e.escenario AND l.id = e.id AND l.rn = 1
GROUP BY e.escenario, e.id
