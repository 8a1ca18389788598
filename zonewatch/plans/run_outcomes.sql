-- Events per run and outcome, a null outcome reported as 'unknown'.
SELECT escenario, coalesce(outcome, 'unknown') AS outcome, count(*)::BIGINT AS events
FROM metric_events GROUP BY ALL
