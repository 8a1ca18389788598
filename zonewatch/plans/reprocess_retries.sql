-- Retry passes per request: attempt k decided by the earliest row with retry_count k.
WITH a AS (
  SELECT *, coalesce(confidence_min, 0.0) AS c, coalesce(nullif(bins, 0), 5) AS b, coalesce(retry_count, 0) AS rc
  FROM attempts
),
v AS (
  SELECT a.*,
    CASE WHEN zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
         WHEN type = 'Q4' AND (zone_id_b IS NULL OR zone_id_b NOT IN (SELECT zone_id FROM zones)) THEN 'unknown_zone_b'
         WHEN type IS NULL OR type NOT IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN 'unknown_type'
         WHEN type = 'Q5' AND b < 0 THEN 'bad_bins' END AS error
  FROM a
),
d AS (
  SELECT id, rc AS k, arg_min(error IS NULL AND coalesce(backend_ok, false),
                          (ts, NOT coalesce(backend_ok, false), NOT (error IS NULL AND coalesce(backend_ok, false)))) AS ok,
         min(ts) AS ts
  FROM v WHERE id IS NOT NULL GROUP BY id, rc
),
r AS (
  SELECT d0.id,
         d0.ok AS ok0, d0.ts AS ts0, d1.ok AS ok1, d1.ts AS ts1, d2.ok AS ok2, d2.ts AS ts2
  FROM d d0 LEFT JOIN d d1 ON d1.id = d0.id AND d1.k = 1 LEFT JOIN d d2 ON d2.id = d0.id AND d2.k = 2
  WHERE d0.k = 0
)
SELECT id,
  CASE WHEN ok0 THEN 'ok' WHEN ok1 IS NULL THEN 'pending' WHEN ok1 THEN 'ok' WHEN ok2 IS NULL THEN 'pending'
       WHEN ok2 THEN 'ok' ELSE 'dlq' END AS final_status,
  (CASE WHEN ok0 THEN 1 WHEN ok1 IS NULL THEN 1 WHEN ok1 THEN 2 WHEN ok2 IS NULL THEN 2 ELSE 3 END)::INTEGER AS attempts,
  CASE WHEN ok0 THEN ts0 WHEN ok1 IS NULL THEN ts0 WHEN ok1 THEN ts1 WHEN ok2 IS NULL THEN ts1 ELSE ts2 END AS last_ts
FROM r
