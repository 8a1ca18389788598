-- Distinct normalized parameter sets of valid attempts with attempt and request counts.
WITH a AS (
  SELECT *, coalesce(confidence_min, 0.0) AS c, coalesce(nullif(bins, 0), 5) AS b FROM attempts
),
v AS (
  SELECT a.*,
    CASE WHEN zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
         WHEN type = 'Q4' AND (zone_id_b IS NULL OR zone_id_b NOT IN (SELECT zone_id FROM zones)) THEN 'unknown_zone_b'
         WHEN type IS NULL OR type NOT IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN 'unknown_type'
         WHEN type = 'Q5' AND b < 0 THEN 'bad_bins' END AS error
  FROM a
)
SELECT type, zone_id, c AS confidence_min,
       CASE WHEN type = 'Q4' THEN zone_id_b END AS zone_id_b,
       CASE WHEN type = 'Q5' THEN b END::INTEGER AS bins,
       count(*)::BIGINT AS attempts, count(DISTINCT id)::BIGINT AS requests
FROM v WHERE error IS NULL GROUP BY ALL
