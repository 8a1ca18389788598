-- The request consumer's metric events: reuse periods stepped from one opening
-- success to the next (3,600 s), failures routed to retry or dead letter (3 attempts).
WITH RECURSIVE a AS (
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
k AS (
  SELECT v.*, CASE type
           WHEN 'Q1' THEN 'count:' || coalesce(zone_id, '') || ':conf=' || c::VARCHAR
           WHEN 'Q2' THEN 'area:' || coalesce(zone_id, '') || ':conf=' || c::VARCHAR
           WHEN 'Q3' THEN 'density:' || coalesce(zone_id, '') || ':conf=' || c::VARCHAR
           WHEN 'Q4' THEN 'compare:density:' || coalesce(zone_id, '') || ':' || coalesce(zone_id_b, '') || ':conf=' || c::VARCHAR
           WHEN 'Q5' THEN 'confidence_dist:' || coalesce(zone_id, '') || ':bins=' || b::VARCHAR || ':conf=' || c::VARCHAR
           ELSE 'unknown:' || coalesce(zone_id, '') || ':' || coalesce(type, '') END AS result_key,
         (error IS NULL AND coalesce(backend_ok, false)) AS ok
  FROM v
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY escenario, result_key ORDER BY ts, id, rc) AS pos FROM k
),
s AS (SELECT escenario, result_key, ts, pos FROM o WHERE ok),
chain(escenario, result_key, ts, pos) AS (
  SELECT escenario, result_key, arg_min(ts, pos), min(pos) FROM s GROUP BY escenario, result_key
  UNION ALL
  SELECT c.escenario, c.result_key, n.ts, n.pos
  FROM chain c, LATERAL (
    SELECT s.ts, s.pos FROM s s
    WHERE s.escenario = c.escenario AND s.result_key = c.result_key AND s.ts >= c.ts + 3600
    ORDER BY s.pos LIMIT 1) n
),
l AS (
  SELECT o.*,
         EXISTS (SELECT 1 FROM chain h WHERE h.escenario = o.escenario AND h.result_key = o.result_key
                 AND h.pos < o.pos AND o.ts < h.ts + 3600) AS hit
  FROM o o
)
SELECT id, result_key,
       CASE WHEN hit THEN 'hit' WHEN ok THEN 'miss_ok' WHEN rc + 1 >= 3 THEN 'dlq' ELSE 'retry' END AS outcome,
       (CASE WHEN NOT hit AND NOT ok THEN rc + 1 ELSE rc END)::INTEGER AS retry_count,
       CASE WHEN NOT hit AND NOT ok THEN true ELSE rc > 0 END AS retried,
       consumer_id, ts, latencia_ms, escenario
FROM l
