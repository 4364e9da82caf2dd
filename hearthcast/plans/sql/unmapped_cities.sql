-- unmapped_cities: result statement over the input tables (DuckDB).
SELECT city_norm, coalesce(trim(regexp_replace(regexp_replace(upper(city_norm), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') AS map_key,
  count(*) FILTER (WHERE horizon_years = 5) AS rows_5y, count(*) FILTER (WHERE horizon_years = 10) AS rows_10y
FROM stacked GROUP BY city_norm
HAVING coalesce(trim(regexp_replace(regexp_replace(upper(city_norm), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') NOT IN (SELECT geo_key FROM geo_points)
