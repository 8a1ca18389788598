-- The twenty most requested result keys; ties to the smaller key.
WITH a AS (
  SELECT *, coalesce(confidence_min, 0.0)::VARCHAR AS c, coalesce(nullif(bins, 0), 5)::VARCHAR AS b FROM attempts
),
k AS (
  SELECT CASE type
           WHEN 'Q1' THEN 'count:' || coalesce(zone_id, '') || ':conf=' || c
           WHEN 'Q2' THEN 'area:' || coalesce(zone_id, '') || ':conf=' || c
           WHEN 'Q3' THEN 'density:' || coalesce(zone_id, '') || ':conf=' || c
           WHEN 'Q4' THEN 'compare:density:' || coalesce(zone_id, '') || ':' || coalesce(zone_id_b, '') || ':conf=' || c
           WHEN 'Q5' THEN 'confidence_dist:' || coalesce(zone_id, '') || ':bins=' || b || ':conf=' || c
           ELSE 'unknown:' || coalesce(zone_id, '') || ':' || coalesce(type, '') END AS result_key
  FROM a
)
SELECT result_key, count(*)::BIGINT AS attempts,
       (row_number() OVER (ORDER BY count(*) DESC, result_key::BLOB ASC))::INTEGER AS rank
FROM k GROUP BY result_key
ORDER BY attempts DESC, result_key::BLOB ASC LIMIT 20
