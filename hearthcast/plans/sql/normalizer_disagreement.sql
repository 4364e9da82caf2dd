-- normalizer_disagreement: result statement over the input tables (DuckDB).
SELECT RegionID, RegionName, map_key, raw_key,
  raw_key IN (SELECT geo_key FROM geo_points) AS in_lookup_by_raw,
  map_key IN (SELECT geo_key FROM geo_points) AS in_lookup_by_norm
FROM (SELECT RegionID, RegionName, coalesce(trim(regexp_replace(regexp_replace(upper(coalesce(trim(regexp_replace(regexp_replace(upper(RegionName), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '')), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') AS map_key, coalesce(trim(regexp_replace(regexp_replace(upper(RegionName), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') AS raw_key FROM eligible)
WHERE map_key <> raw_key
