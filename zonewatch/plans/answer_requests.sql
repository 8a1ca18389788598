-- Every attempt normalized, validated and answered by brute force over the buildings.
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
bl AS (
  SELECT latitude, longitude,
         CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS area,
         CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS conf
  FROM buildings
),
zt AS (
  SELECT DISTINCT zone_id, c FROM v WHERE error IS NULL
  UNION SELECT DISTINCT zone_id_b, c FROM v WHERE error IS NULL AND type = 'Q4'
),
prof AS (
  SELECT zt.zone_id, zt.c, count(bl.latitude) AS n, count(bl.area) AS na, coalesce(sum(bl.area), 0.0) AS ta,
         any_value(z.area_km2) AS km
  FROM zt JOIN zones z ON z.zone_id = zt.zone_id
  LEFT JOIN bl ON bl.latitude BETWEEN z.lat_min AND z.lat_max AND bl.longitude BETWEEN z.lon_min AND z.lon_max
              AND bl.conf >= zt.c
  GROUP BY zt.zone_id, zt.c
),
hp AS (SELECT DISTINCT zone_id, c, b FROM v WHERE error IS NULL AND type = 'Q5'),
hg AS (
  SELECT hp.zone_id, hp.c, hp.b, z.lat_min, z.lat_max, z.lon_min, z.lon_max, r.bucket,
         r.bucket * (1.0::DOUBLE / hp.b) AS lo,
         CASE WHEN r.bucket + 1 = hp.b THEN 1.0::DOUBLE ELSE (r.bucket + 1) * (1.0::DOUBLE / hp.b) END AS hi
  FROM hp JOIN zones z USING (zone_id), LATERAL (SELECT unnest(range(hp.b)) AS bucket) r
),
hc AS (
  SELECT hg.zone_id, hg.c, hg.b, hg.bucket, count(bl.latitude) AS cnt
  FROM hg LEFT JOIN bl ON bl.latitude BETWEEN hg.lat_min AND hg.lat_max AND bl.longitude BETWEEN hg.lon_min AND hg.lon_max
                      AND bl.conf >= hg.c AND bl.conf >= hg.lo
                      AND (bl.conf < hg.hi OR (hg.bucket = hg.b - 1 AND bl.conf <= 1.0))
  GROUP BY ALL
),
ha AS (SELECT zone_id, c, b, list(cnt::BIGINT ORDER BY bucket) AS hist FROM hc GROUP BY ALL)
SELECT v.id, v.type, v.zone_id, v.rc::INTEGER AS retry_count, v.error,
  CASE WHEN v.error IS NULL AND v.type IN ('Q1', 'Q2') THEN pa.n END::BIGINT AS n,
  CASE WHEN v.error IS NULL AND v.type = 'Q2' THEN (CASE WHEN pa.n = 0 THEN 0.0 WHEN pa.na = 0 THEN NULL ELSE pa.ta / pa.na END) END::DOUBLE AS avg_area,
  CASE WHEN v.error IS NULL AND v.type = 'Q2' THEN pa.ta END::DOUBLE AS total_area,
  CASE WHEN v.error IS NULL AND v.type = 'Q3' THEN pa.n / pa.km END::DOUBLE AS density,
  CASE WHEN v.error IS NULL AND v.type = 'Q4' THEN pa.n / pa.km END::DOUBLE AS dens_a,
  CASE WHEN v.error IS NULL AND v.type = 'Q4' THEN pb.n / pb.km END::DOUBLE AS dens_b,
  CASE WHEN v.error IS NULL AND v.type = 'Q4' THEN (CASE WHEN pa.n / pa.km > pb.n / pb.km THEN v.zone_id ELSE v.zone_id_b END) END AS winner,
  CASE WHEN v.error IS NULL AND v.type = 'Q5' THEN ha.hist END AS hist
FROM v
LEFT JOIN prof pa ON pa.zone_id = v.zone_id AND pa.c = v.c
LEFT JOIN prof pb ON pb.zone_id = v.zone_id_b AND pb.c = v.c
LEFT JOIN ha ON ha.zone_id = v.zone_id AND ha.c = v.c AND ha.b = v.b
