-- city_search_coordinates: result statement over the input tables (DuckDB).
SELECT r.request_id, g.geo_key, g.lat, g.lon
FROM req r JOIN geo_points g ON g.geo_key = coalesce(trim(regexp_replace(regexp_replace(upper(r.city), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), '') WHERE r.kind = 'predict'
