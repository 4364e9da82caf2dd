-- normalize_city_keys: result statement over the input tables (DuckDB).
SELECT raw, coalesce(trim(regexp_replace(regexp_replace(upper(raw), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS key FROM (
  SELECT RegionName AS raw FROM home_values UNION SELECT city FROM campus_results UNION SELECT city FROM district_results
  UNION SELECT city FROM forecast_requests UNION SELECT unnest(cities) FROM forecast_requests)
