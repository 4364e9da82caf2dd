-- geo_key_normalization: result statement over the input tables (DuckDB).
SELECT raw, coalesce(trim(regexp_replace(regexp_replace(upper(raw), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') AS key,
  coalesce(trim(regexp_replace(regexp_replace(upper(raw), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') IN (SELECT geo_key FROM geo_points) AS matched
FROM (SELECT RegionName AS raw FROM home_values UNION SELECT city FROM forecast_requests)
