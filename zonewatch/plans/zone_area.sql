-- Mean and total footprint area and count per zone and threshold (brute force).
WITH p AS (
WITH t AS (SELECT unnest([0.0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS confidence_min),
b AS (
  SELECT latitude, longitude,
         CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS area,
         CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence
  FROM buildings
),
s AS (
  SELECT z.zone_id, t.confidence_min, z.area_km2,
         count(b.latitude)::BIGINT AS n,
         count(b.area)::BIGINT AS n_area,
         coalesce(sum(b.area), 0.0)::DOUBLE AS total_area
  FROM zones z CROSS JOIN t
  LEFT JOIN b ON b.latitude BETWEEN z.lat_min AND z.lat_max
             AND b.longitude BETWEEN z.lon_min AND z.lon_max
             AND b.confidence >= t.confidence_min
  GROUP BY z.zone_id, t.confidence_min, z.area_km2
)
SELECT zone_id, confidence_min, n,
       CASE WHEN n = 0 THEN 0.0 WHEN n_area = 0 THEN NULL ELSE total_area / n_area END::DOUBLE AS avg_area,
       total_area,
       (n / area_km2)::DOUBLE AS density
FROM s
)
SELECT zone_id, confidence_min, avg_area, total_area, n FROM p
