-- Confidence histogram per zone, threshold and bucket count, counting each
-- bucket directly from its edges (last bucket closed at 1.0).
WITH t AS (SELECT unnest([0.0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS confidence_min),
k AS (SELECT unnest([3, 5, 7, 10]::INTEGER[]) AS bins),
g AS (
  SELECT z.*, t.confidence_min, k.bins, r.bucket::INTEGER AS bucket,
         r.bucket * (1.0::DOUBLE / k.bins) AS lo,
         CASE WHEN r.bucket + 1 = k.bins THEN 1.0::DOUBLE ELSE (r.bucket + 1) * (1.0::DOUBLE / k.bins) END AS hi
  FROM zones z CROSS JOIN t CROSS JOIN k CROSS JOIN LATERAL (SELECT unnest(range(k.bins)) AS bucket) r
),
b AS (
  SELECT latitude, longitude, CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence
  FROM buildings
)
SELECT g.zone_id, g.confidence_min, g.bins, g.bucket, g.lo AS min, g.hi AS max, count(b.latitude)::BIGINT AS count
FROM g LEFT JOIN b
  ON b.latitude BETWEEN g.lat_min AND g.lat_max
 AND b.longitude BETWEEN g.lon_min AND g.lon_max
 AND b.confidence >= g.confidence_min
 AND b.confidence >= g.lo
 AND (b.confidence < g.hi OR (g.bucket = g.bins - 1 AND b.confidence <= 1.0))
GROUP BY ALL
