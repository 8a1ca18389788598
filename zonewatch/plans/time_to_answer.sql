-- Seconds from a request's creation to its first successful event, per run.
WITH requests AS (
    SELECT escenario, id, created_at,
           min(CASE WHEN outcome IN ('hit', 'miss_ok') AND ts <> 0 THEN ts END) - created_at AS wait,
           count(*) FILTER (WHERE outcome = 'retry') > 0 AS retried
    FROM metric_events
    WHERE id <> '' AND created_at <> 0
    GROUP BY escenario, id, created_at
)
SELECT escenario, count(*) AS requests, count(wait) AS answered, count(*) FILTER (WHERE retried) AS retried,
       quantile_cont(wait, 0.5) AS p50_s, quantile_cont(wait, 0.95) AS p95_s, max(wait) AS max_s
FROM requests
GROUP BY escenario
