-- Attempts that followed a backend error, per run and error.
SELECT escenario, last_error.status_code AS status_code, last_error.error AS error, count(*) AS failures,
       count(DISTINCT id) AS requests, count(*) FILTER (WHERE backend_ok) AS next_ok, min(ts) AS first_ts, max(ts) AS last_ts
FROM attempts
WHERE last_error IS NOT NULL
GROUP BY ALL
