-- Every (building, zone) pair whose box contains the building, NaN as null.
SELECT z.zone_id, b.latitude, b.longitude,
       CASE WHEN isnan(b.area_in_meters) THEN NULL ELSE b.area_in_meters END AS area_in_meters,
       CASE WHEN isnan(b.confidence) THEN NULL ELSE b.confidence END AS confidence
FROM buildings b JOIN zones z
  ON b.latitude BETWEEN z.lat_min AND z.lat_max AND b.longitude BETWEEN z.lon_min AND z.lon_max
