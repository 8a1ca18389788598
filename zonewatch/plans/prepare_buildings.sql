-- Building rows inside at least one zone, once each, four columns, NaN as null.
SELECT latitude, longitude,
       CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS area_in_meters,
       CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence
FROM buildings b
WHERE EXISTS (SELECT 1 FROM zones z
              WHERE b.latitude BETWEEN z.lat_min AND z.lat_max AND b.longitude BETWEEN z.lon_min AND z.lon_max)
